-- Events whose properties text is not valid JSON.
select distinct event_id, properties from web_events where properties is not null and not json_valid(properties)
