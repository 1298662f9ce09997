-- Per signup cohort: customers, ordering customers and days from registration to first order.
with s as @customer_order_summary@,
d as (select *, cast(first_order_date - registration_date as integer) as days from s where signup_cohort is not null)
select signup_cohort, count(*) as customers, count(*) filter (where lifetime_orders > 0) as ordering_customers,
       cast((20000 * count(*) filter (where lifetime_orders > 0) + count(*)) // (2 * count(*)) as double) / 100 as ordering_pct,
       case when count(days) > 0 then cast(sign(sum(days)) * ((20 * abs(sum(days)) + count(days)) // (2 * count(days))) as double) / 10 end as avg_days_to_first_order,
       cast(quantile_cont(days, 0.5) as double) as median_days_to_first_order
from d group by signup_cohort
