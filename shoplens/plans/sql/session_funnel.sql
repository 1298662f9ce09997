-- Browsing sessions. A session opens at every moment of funnel activity that
-- follows 1,800 seconds without any; each event belongs to the latest opening.
with activity as (
  select distinct event_id, customer_id, event_name, event_timestamp from web_events
  where event_name in ('page_view', 'product_viewed', 'added_to_cart', 'checkout_started',
                       'payment_submitted', 'order_confirmed')),
moments as (select distinct customer_id, event_timestamp from activity where customer_id is not null),
openings as (
  select customer_id, event_timestamp as opened_at,
         row_number() over (partition by customer_id order by event_timestamp) as session_number
  from moments m
  where not exists (
    select 1 from moments before
    where before.customer_id = m.customer_id and before.event_timestamp < m.event_timestamp
      and before.event_timestamp >= m.event_timestamp - interval 1800 seconds)),
placed as (
  select activity.*, session_number
  from activity asof left join openings
    on activity.customer_id = openings.customer_id and activity.event_timestamp >= openings.opened_at),
totals as (
  select customer_id, session_number, min(event_timestamp) as session_start, max(event_timestamp) as session_end,
         count(*) as total_events, histogram(event_name) as n
  from placed group by all),
named as (
  select *, coalesce(n['page_view'], 0) as page_views, coalesce(n['product_viewed'], 0) as product_views,
         coalesce(n['added_to_cart'], 0) as add_to_carts, coalesce(n['checkout_started'], 0) as checkout_starts,
         coalesce(n['payment_submitted'], 0) + coalesce(n['order_confirmed'], 0) as purchases
  from totals)
select customer_id || '-' || session_number as session_id, customer_id, session_start, session_end,
       (epoch_us(session_end) - epoch_us(session_start)) / 6e7 as session_duration_minutes,
       total_events, page_views, product_views, add_to_carts, checkout_starts, purchases,
       page_views > 0 as reached_page_view, product_views > 0 as reached_product_view,
       add_to_carts > 0 as reached_add_to_cart, checkout_starts > 0 as reached_checkout_start,
       purchases > 0 as reached_purchase,
       coalesce(if(purchases > 0, 'purchase', null), if(checkout_starts > 0, 'checkout_start', null),
                if(add_to_carts > 0, 'add_to_cart', null), if(product_views > 0, 'product_view', null),
                'page_view') as furthest_stage,
       session_start::date as session_date
from named
