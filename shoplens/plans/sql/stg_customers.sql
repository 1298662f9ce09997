-- Customers with their registration date.
select distinct customer_id, registered_at, country, city, acquisition_channel,
       cast(registered_at as date) as registration_date
from customers
