-- Distinct events and customers per hour and event name.
select date_trunc('hour', event_timestamp) as window_start, event_name,
       count(*) as events, count(distinct customer_id) as customers
from (select distinct * from web_events) group by 1, 2
