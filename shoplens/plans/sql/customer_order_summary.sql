-- Lifetime order metrics and order-count segment for every customer.
with c as (select distinct * from customers),
     o as (select distinct * from shop_orders),
     r as (select distinct * from order_returns),
     per as (
       select customer_id, count(*) as lifetime_orders,
              sum(total_amount - discount_amount) as revenue,
              avg(total_amount - discount_amount) as aov,
              min(cast(ordered_at as date)) as first_order_date,
              max(cast(ordered_at as date)) as last_order_date,
              count(*) filter (where status = 'completed') as completed_orders,
              count(*) filter (where status = 'cancelled') as cancelled_orders
       from o group by customer_id),
     ret as (
       select o.customer_id, count(*) as lifetime_returns
       from r join o on o.order_id = r.order_id group by o.customer_id)
select c.customer_id, c.country, cast(c.registered_at as date) as registration_date,
       cast(date_trunc('month', c.registered_at) as date) as signup_cohort,
       cast(coalesce(per.lifetime_orders, 0) as bigint) as lifetime_orders,
       cast(coalesce(per.revenue, 0) as decimal(21,2)) as lifetime_revenue,
       cast(coalesce(per.aov, 0) as double) as avg_order_value,
       per.first_order_date, per.last_order_date,
       cast(coalesce(per.completed_orders, 0) as bigint) as completed_orders,
       cast(coalesce(per.cancelled_orders, 0) as bigint) as cancelled_orders,
       cast(coalesce(ret.lifetime_returns, 0) as bigint) as lifetime_returns,
       case when coalesce(per.lifetime_orders, 0) >= 5 then 'loyal'
            when coalesce(per.lifetime_orders, 0) >= 2 then 'repeat'
            when coalesce(per.lifetime_orders, 0) = 1 then 'one_time'
            else 'never_ordered' end as customer_segment,
       cast(per.last_order_date - per.first_order_date as integer) as customer_lifespan_days
from c left join per on per.customer_id = c.customer_id
       left join ret on ret.customer_id = c.customer_id
