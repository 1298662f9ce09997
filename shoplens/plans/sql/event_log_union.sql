-- Click events plus one registration event per registered customer.
select distinct event_id, customer_id, event_name, event_timestamp, properties from web_events
union all
select 'reg-' || customer_id, customer_id, 'account_registered', registered_at, '{}'
from (select distinct * from customers) where registered_at is not null
