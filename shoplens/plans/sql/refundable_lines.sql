-- Lines of returned orders with the order time and the full refund value.
with i as (select distinct * from order_items), o as (select distinct * from shop_orders)
select i.order_item_id, i.order_id, i.product_id, i.quantity, o.ordered_at, i.quantity * i.unit_price as refund_amount
from i join o on o.order_id = i.order_id where o.status in ('returned')
