-- Benefit uses implied by orders placed during a membership.
with p as @order_membership_matches@,
o as (select distinct * from shop_orders),
j as (select p.order_id, p.membership_id, p.customer_id, o.ordered_at, o.shipping_method, o.discount_amount
      from p join o on o.order_id = p.order_id)
select order_id, membership_id, 'free_delivery' as benefit_type, customer_id, ordered_at as used_at
from j where contains(shipping_method, 'free')
union all
select order_id, membership_id, 'discount_10pct', customer_id, ordered_at from j where discount_amount > 0
