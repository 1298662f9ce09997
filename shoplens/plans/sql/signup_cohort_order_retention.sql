-- Share of each signup-month cohort ordering (not cancelled) in each later month.
with c as (select distinct customer_id, cast(date_trunc('month', registered_at) as date) as cohort
           from customers where registered_at is not null),
o as (select distinct * from shop_orders),
sizes as (select cohort, count(*) as cohort_size from c group by cohort),
act as (
  select c.cohort, cast((year(o.ordered_at) - year(c.cohort)) * 12 + month(o.ordered_at) - month(c.cohort) as integer) as month_offset,
         count(distinct c.customer_id) as active_customers
  from o join c on c.customer_id = o.customer_id
  where o.status <> 'cancelled'
  group by 1, 2)
select act.cohort as signup_cohort, act.month_offset, act.active_customers, sizes.cohort_size,
       cast((20000 * act.active_customers + sizes.cohort_size) // (2 * sizes.cohort_size) as double) / 100 as retention_pct
from act join sizes on sizes.cohort = act.cohort where act.month_offset >= 0
