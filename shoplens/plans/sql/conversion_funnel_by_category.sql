-- Funnel per day and category of the products that a session viewed or added to its cart.
with tagged as @sessionize_funnel_events@,
seen as (
  select session_id, category, bool_or(event_name = 'product_viewed') as viewed, bool_or(event_name = 'added_to_cart') as added
  from tagged left join (select distinct event_id, product_id from event_products) using (event_id)
  left join products using (product_id)
  where event_name in ('product_viewed', 'added_to_cart') group by all),
d as (
  select session_date, category, count(*) as n, count(*) filter (where viewed) as pv, count(*) filter (where added) as ac,
         count(*) filter (where added and reached_checkout_start) as cs, count(*) filter (where added and reached_purchase) as pu
  from seen join @session_funnel@ using (session_id) group by all)
select session_date, category, n as total_sessions, pv as product_view_sessions, ac as add_to_cart_sessions,
       cs as checkout_start_sessions, pu as purchase_sessions,
       if(pv > 0, ((20000 * ac + pv) // (2 * pv))::double / 100, null) as view_to_cart_rate,
       if(ac > 0, ((20000 * cs + ac) // (2 * ac))::double / 100, null) as cart_to_checkout_rate,
       if(cs > 0, ((20000 * pu + cs) // (2 * cs))::double / 100, null) as checkout_to_purchase_rate,
       ((20000 * pu + n) // (2 * n))::double / 100 as overall_conversion_rate
from d
