-- Each order line with its product attributes and its order's customer, date and status.
with i as (select distinct * from order_items),
     o as (select distinct * from shop_orders),
     p as (select distinct * from products)
select i.order_item_id, i.order_id, o.customer_id, cast(o.ordered_at as date) as order_date,
       o.status as order_status, i.product_id, p.brand, p.category, p.subcategory,
       i.quantity, i.unit_price, i.quantity * i.unit_price as line_total, p.price as current_price
from i join p on p.product_id = i.product_id join o on o.order_id = i.order_id
