-- Sessions with a filled cart and no purchase, and what their carts held.
with tagged as @sessionize_funnel_events@,
abandoned as (
  select session_id, session_date from @session_funnel@
  where customer_id is not null and reached_add_to_cart and not reached_purchase),
held as (
  select session_id, sum(quantity * unit_price) as held
  from tagged join (select distinct * from event_products) using (event_id)
  where event_name = 'added_to_cart' group by all)
select session_date, count(*) as abandoned_carts, sum(held) as abandoned_value
from abandoned left join held using (session_id) group by all
