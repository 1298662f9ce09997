-- Late deliveries per carrier, warehouse city and country of the customer.
with parcels as (
  select d.carrier, d.warehouse_city, c.country, date_diff('day', estimated_delivery_at, delivered_at) as delay
  from (select distinct * from deliveries) d
  left join (select distinct order_id, customer_id from shop_orders) o using (order_id)
  left join (select distinct customer_id, country from customers) c using (customer_id))
select carrier, warehouse_city, country, count(*) as deliveries, count(delay) as arrived_deliveries,
       count(*) filter (where delay > 0) as late_deliveries,
       round(100.0 * count(*) filter (where delay > 0) / nullif(count(delay), 0), 2) as late_rate,
       round(sum(delay)::double / nullif(count(delay), 0), 1) as avg_delay_days
from parcels group by 1, 2, 3
