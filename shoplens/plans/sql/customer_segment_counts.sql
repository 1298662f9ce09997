-- Customers and lifetime revenue per country and order-count segment.
with s as @customer_order_summary@
select country, customer_segment, count(*) as customers,
       cast(sum(lifetime_revenue) as decimal(31,2)) as lifetime_revenue, cast(sum(lifetime_orders) as bigint) as lifetime_orders
from s group by country, customer_segment
