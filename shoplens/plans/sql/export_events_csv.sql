-- Every web_events row, repeats included, as read back from the CSV export.
select event_id, customer_id, event_name, event_timestamp, properties from web_events
