-- Buyers by lifetime revenue, in five groups.
select customer_id, lifetime_revenue, row_number() over w as value_rank, ntile(5) over w as quintile
from @customer_order_summary@ where lifetime_orders > 0
window w as (order by lifetime_revenue desc, customer_id)
