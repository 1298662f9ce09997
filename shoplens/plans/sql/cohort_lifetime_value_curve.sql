-- Revenue per signup month and month since, with its running sum per customer.
with people as (select customer_id, date_trunc('month', registered_at)::date as signup_cohort from customers),
sizes as (select signup_cohort, count(*) as cohort_size from people where signup_cohort <= date '2025-06-30' group by all),
months as (
  select signup_cohort, cohort_size,
         unnest(range(0, 1 + date_diff('month', signup_cohort, date '2025-06-30')))::int as month_offset from sizes),
paid as (
  select signup_cohort, date_diff('month', signup_cohort, ordered_at::date) as month_offset, sum(total_amount - discount_amount) as paid
  from (select distinct * from shop_orders) join people using (customer_id) where ordered_at::date <= date '2025-06-30' group by all),
curve as (
  select signup_cohort, month_offset, cohort_size, coalesce(paid, 0) as revenue,
         sum(coalesce(paid, 0)) over (partition by signup_cohort order by month_offset) as total
  from months left join paid using (signup_cohort, month_offset))
select signup_cohort, month_offset, cohort_size, revenue, total as cumulative_revenue,
       sign(total) * ((200 * abs(total) + cohort_size)::hugeint // (2 * cohort_size)) / 100 as revenue_per_customer
from curve
