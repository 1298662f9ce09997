-- Daily delivered revenue with sums over this row and the six rows before it.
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
select *,
       cast(sum(gross_revenue) over w as decimal(38,2)) as revenue_7d_rolling,
       cast(sum(order_count) over w as bigint) as orders_7d_rolling
from d
window w as (partition by country, category order by order_date, is_member_order
             rows between 6 preceding and current row)
