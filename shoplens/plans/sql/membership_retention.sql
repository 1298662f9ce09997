-- Membership cohorts by start month and plan (as of 2025-06-30).
with m as (select distinct *, cast(coalesce(ended_at, date '2025-06-30') - started_at as integer) as tenure_days from memberships),
act as @monthly_active_memberships@,
g as (
  select cast(date_trunc('month', started_at) as date) as start_cohort, plan_name,
         count(*) as total_signups, count(*) filter (where status = 'active') as active_members,
         count(*) filter (where status = 'cancelled') as cancelled_members,
         sum(tenure_days) as ts, count(tenure_days) as tn,
         cast(quantile_cont(tenure_days, 0.5) as double) as median_tenure_days
  from m group by 1, 2)
select g.start_cohort, g.plan_name, g.total_signups, g.active_members, g.cancelled_members,
       cast((20000 * g.cancelled_members + g.total_signups) // (2 * g.total_signups) as double) / 100 as churn_rate,
       cast(sign(g.ts) * ((2 * abs(g.ts) + g.tn) // (2 * g.tn)) as double) as avg_tenure_days,
       g.median_tenure_days, act.active_members_count as current_month_active,
       cast((20000 * g.active_members + g.total_signups) // (2 * g.total_signups) as double) / 100 as retention_rate
from g left join act on act.report_month = g.start_cohort and act.plan_name = g.plan_name
