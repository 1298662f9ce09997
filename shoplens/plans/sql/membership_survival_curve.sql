-- Product-limit estimate of how long memberships last, open ones as far as observed.
with m as (
  select plan_name, coalesce(ended_at <= date '2025-06-30', false) as ended,
         case when ended_at <= date '2025-06-30' then ended_at else date '2025-06-30' end - started_at as day
  from memberships where started_at <= date '2025-06-30' and coalesce(ended_at >= started_at, true)),
d as (select plan_name, day, count(*) as ended from m where ended group by plan_name, day),
r as (select d.*, (select count(*) from m where m.plan_name = d.plan_name and m.day >= d.day) as at_risk from d)
select plan_name, cast(day as int) as day, ended, at_risk,
       product(1 - ended / at_risk) over (partition by plan_name order by day) as survival
from r
