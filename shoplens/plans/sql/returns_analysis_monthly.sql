-- Monthly returns by category and reason; rate against 'completed' orders of the month.
with l as @order_items_enriched@,
r as (select distinct * from order_returns),
j as (select r.*, l.category, cast(date_trunc('month', r.initiated_at) as date) as return_month
      from r join l on l.order_item_id = r.order_item_id),
g as (
  select return_month, category, reason, count(*) as return_count,
         cast(sum(refund_amount) as decimal(20,2)) as total_refund_amount,
         cast(avg(refund_amount) as double) as avg_refund_amount,
         cast(avg(received_at - initiated_at) as double) as avg_processing_days
  from j group by return_month, category, reason),
base as (
  select cast(date_trunc('month', order_date) as date) as return_month, category, count(distinct order_id) as n
  from l where order_status = 'completed' group by 1, 2)
select g.*, case when base.n > 0 then cast((20000 * g.return_count + base.n) // (2 * base.n) as double) / 100 end as return_rate
from g left join base on base.return_month = g.return_month and base.category = g.category
