-- Orders with order date, net amount and free-shipping flag.
select distinct order_id, customer_id, ordered_at, status, total_amount, discount_amount,
       payment_method, shipping_method,
       cast(ordered_at as date) as order_date,
       total_amount - discount_amount as net_amount,
       coalesce(shipping_method = 'standard_free', false) as is_free_shipping
from shop_orders
