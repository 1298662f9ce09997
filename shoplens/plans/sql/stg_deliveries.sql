-- Deliveries with transit days, delay days and on-time flag.
select distinct delivery_id, order_id, carrier, warehouse_city, shipped_at, estimated_delivery_at,
       delivered_at, delivery_status,
       cast(delivered_at - shipped_at as integer) as transit_days,
       cast(delivered_at - estimated_delivery_at as integer) as delay_days,
       coalesce(delivered_at <= estimated_delivery_at, false) as is_on_time
from deliveries
