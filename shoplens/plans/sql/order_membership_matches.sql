-- Orders matched to every membership of the customer covering the order date (as of 2025-06-30).
with o as (select distinct * from shop_orders), m as (select distinct * from memberships)
select o.order_id, m.membership_id, o.customer_id, cast(o.ordered_at as date) as order_date, m.plan_name
from o join m on m.customer_id = o.customer_id
 and cast(o.ordered_at as date) between m.started_at and coalesce(m.ended_at, date '2025-06-30')
