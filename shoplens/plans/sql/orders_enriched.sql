-- Each order with country, basket size, delivery metrics and covering membership (as of 2025-06-30).
with o as (select distinct * from shop_orders),
     i as (select distinct * from order_items),
     d as (select distinct * from deliveries),
     m as (select distinct * from memberships),
     c as (select distinct * from customers),
     basket as (
       select order_id, count(*) as item_count, cast(sum(quantity) as bigint) as total_units
       from i group by order_id)
select o.order_id, o.customer_id, c.country, cast(o.ordered_at as date) as order_date,
       o.status as order_status, o.total_amount, o.total_amount - o.discount_amount as net_amount,
       coalesce(o.shipping_method = 'standard_free', false) as is_free_shipping,
       b.item_count, b.total_units, d.carrier,
       cast(d.delivered_at - d.shipped_at as integer) as transit_days,
       cast(d.delivered_at - d.estimated_delivery_at as integer) as delay_days,
       case when d.delivery_id is null then null
            else coalesce(d.delivered_at <= d.estimated_delivery_at, false) end as is_on_time,
       m.membership_id is not null as is_member_order, m.plan_name as membership_plan,
       cast(year(o.ordered_at) as integer) as order_year, cast(month(o.ordered_at) as integer) as order_month,
       cast(date_trunc('week', cast(o.ordered_at as date)) as date) as order_week
from o
left join basket b on b.order_id = o.order_id
left join d on d.order_id = o.order_id
left join c on c.customer_id = o.customer_id
left join m on m.customer_id = o.customer_id
          and cast(o.ordered_at as date) between m.started_at and coalesce(m.ended_at, date '2025-06-30')
