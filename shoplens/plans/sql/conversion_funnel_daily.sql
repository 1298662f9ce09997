-- Daily funnel over the sessions of session_funnel; rates rounded half away from zero.
with s as @session_funnel@,
d as (
  select session_date,
         count(session_id) as total_sessions,
         count(session_id) filter (where reached_product_view) as pv,
         count(session_id) filter (where reached_add_to_cart) as ac,
         count(session_id) filter (where reached_checkout_start) as cs,
         count(session_id) filter (where reached_purchase) as pu,
         avg(session_duration_minutes) as avg_session_duration_minutes
  from s group by session_date)
select session_date, total_sessions, pv as product_view_sessions, ac as add_to_cart_sessions,
       cs as checkout_start_sessions, pu as purchase_sessions, avg_session_duration_minutes,
       case when total_sessions > 0 then cast((20000 * pv + total_sessions) // (2 * total_sessions) as double) / 100 end as view_rate,
       case when pv > 0 then cast((20000 * ac + pv) // (2 * pv) as double) / 100 end as view_to_cart_rate,
       case when ac > 0 then cast((20000 * cs + ac) // (2 * ac) as double) / 100 end as cart_to_checkout_rate,
       case when cs > 0 then cast((20000 * pu + cs) // (2 * cs) as double) / 100 end as checkout_to_purchase_rate,
       case when total_sessions > 0 then cast((20000 * pu + total_sessions) // (2 * total_sessions) as double) / 100 end as overall_conversion_rate
from d
