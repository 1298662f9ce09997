-- Each event once.
select distinct event_id, customer_id, event_name, event_timestamp, properties from web_events
