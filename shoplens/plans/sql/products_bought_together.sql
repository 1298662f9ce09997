-- Pairs of products in one delivered order, with the lift of their meeting.
with bought as (
  select distinct l.order_id, l.product_id
  from order_items l join shop_orders o on o.order_id = l.order_id and o.status = 'delivered'
  join products p on p.product_id = l.product_id),
n as (select product_id, count(*) as orders from bought group by 1),
pairs as (
  select a.product_id as product_id_a, b.product_id as product_id_b, count(*) as orders_together
  from bought a join bought b on a.order_id = b.order_id and a.product_id < b.product_id group by 1, 2)
select product_id_a, product_id_b, orders_together, a.orders as orders_a, b.orders as orders_b,
       orders_together::double * (select count(distinct order_id) from bought) / (a.orders::double * b.orders) as lift
from pairs join n a on a.product_id = product_id_a join n b on b.product_id = product_id_b
