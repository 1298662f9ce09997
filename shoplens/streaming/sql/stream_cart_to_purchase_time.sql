-- Cart events with the first purchase of the customer within the next 24 hours.
with e as (select distinct event_id, customer_id, event_name, event_timestamp from web_events)
select c.event_id as cart_event_id, c.customer_id, c.event_timestamp as carted_at, min(p.event_timestamp) as purchased_at,
       (epoch_us(min(p.event_timestamp)) - epoch_us(c.event_timestamp)) / 60000000.0 as minutes_to_purchase
from e c join e p on p.customer_id = c.customer_id and p.event_name in ('payment_submitted', 'order_confirmed')
  and p.event_timestamp >= c.event_timestamp and p.event_timestamp <= c.event_timestamp + interval 24 hours
where c.event_name = 'added_to_cart' group by c.event_id, c.customer_id, c.event_timestamp
