-- One row per monthly tick of each membership, closing open spans at 2025-06-30.
with m as (select distinct * from memberships),
t as (select membership_id, customer_id, plan_name,
             unnest(generate_series(cast(started_at as timestamp),
                                    cast(coalesce(ended_at, date '2025-06-30') as timestamp),
                                    interval 1 month)) as ts
      from m)
select membership_id, cast(ts as date) as tick_date, customer_id, plan_name,
       cast(date_trunc('month', ts) as date) as tick_month
from t
