-- Orders and amounts per order date and status, each order once.
select cast(ordered_at as date) as order_date, status, count(*) as orders,
       cast(sum(total_amount) as decimal(20,2)) as gross_amount,
       cast(sum(total_amount - discount_amount) as decimal(21,2)) as net_amount
from (select distinct * from shop_orders) group by 1, 2
