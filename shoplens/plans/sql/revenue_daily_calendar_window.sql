-- Daily delivered revenue with sums over the seven calendar days ending on the row's date.
with e as @orders_enriched@,
l as @order_items_enriched@,
pairs as (select e.order_id, e.customer_id, e.order_date, e.country, e.is_member_order, e.net_amount,
                 l.category, l.line_total, l.quantity
          from e join l on l.order_id = e.order_id where e.order_status = 'delivered'),
d as (
  select order_date, country, category, is_member_order,
         count(distinct order_id) as order_count, cast(sum(line_total) as decimal(31,2)) as gross_revenue,
         count(distinct customer_id) as unique_customers, cast(sum(quantity) as bigint) as units_sold,
         cast(avg(net_amount) as double) as avg_order_value
  from pairs group by order_date, country, category, is_member_order)
select a.order_date, a.country, a.category, a.is_member_order, a.order_count, a.gross_revenue,
       a.unique_customers, a.units_sold, a.avg_order_value,
       cast(sum(b.gross_revenue) as decimal(38,2)) as revenue_7d_rolling,
       cast(sum(b.order_count) as bigint) as orders_7d_rolling
from d a join d b on a.country is not distinct from b.country and a.category is not distinct from b.category
                 and b.order_date between a.order_date - 6 and a.order_date
group by all
