-- Click events, one per event id, with their date.
select distinct event_id, customer_id, event_name, event_timestamp, properties,
       cast(event_timestamp as date) as event_date
from web_events
