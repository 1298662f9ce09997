-- Order lines with their line total.
select distinct order_item_id, order_id, product_id, quantity, unit_price,
       quantity * unit_price as line_total
from order_items
