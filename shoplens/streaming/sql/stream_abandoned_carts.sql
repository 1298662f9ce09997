-- Customer sessions with an add-to-cart and no purchase.
select customer_id, session_start, session_end, add_to_carts
from @session_funnel@ where customer_id is not null and reached_add_to_cart and not reached_purchase
