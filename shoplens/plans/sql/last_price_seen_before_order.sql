-- Each order line with the latest earlier price its customer saw for the product.
with i as (select distinct * from order_items),
o as (select distinct * from shop_orders),
seen as (
  select w.event_id, w.customer_id, w.event_timestamp, p.product_id, p.unit_price
  from (select distinct event_id, customer_id, event_timestamp from web_events) w
  join (select distinct * from event_products) p on p.event_id = w.event_id),
pairs as (
  select i.order_item_id, i.order_id, i.unit_price, s.event_timestamp as seen_at, s.unit_price as seen_price,
         row_number() over (partition by i.order_item_id order by s.event_timestamp desc nulls last, s.event_id desc) as place
  from i join o on o.order_id = i.order_id
  left join seen s on s.customer_id = o.customer_id and s.product_id = i.product_id and s.event_timestamp <= o.ordered_at)
select order_item_id, order_id, unit_price, seen_at, seen_price, unit_price - seen_price as price_change
from pairs where place = 1
