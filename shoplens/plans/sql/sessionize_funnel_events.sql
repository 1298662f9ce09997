-- Each distinct funnel event of a known customer with the session whose time it falls into.
select e.event_id, e.event_name, s.session_id
from (select distinct event_id, event_name, customer_id, event_timestamp from web_events
      where event_name in ('page_view', 'product_viewed', 'added_to_cart', 'checkout_started',
                           'payment_submitted', 'order_confirmed')) e
join @session_funnel@ s
  on e.customer_id = s.customer_id and e.event_timestamp between s.session_start and s.session_end
