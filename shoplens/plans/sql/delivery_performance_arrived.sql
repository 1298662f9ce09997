-- Weekly carrier service levels; only parcels that have arrived.
with e as @orders_enriched@
select order_week, country, carrier, is_member_order,
       count(*) as total_deliveries,
       count(*) filter (where is_on_time) as on_time_deliveries,
       count(*) filter (where not is_on_time) as late_deliveries,
       cast((20000 * count(*) filter (where is_on_time) + count(*)) // (2 * count(*)) as double) / 100 as on_time_rate,
       case when count(transit_days) > 0 then cast(sign(sum(transit_days)) * ((20 * abs(sum(transit_days)) + count(transit_days)) // (2 * count(transit_days))) as double) / 10 end as avg_transit_days,
       case when count(delay_days) > 0 then cast(sign(sum(delay_days)) * ((20 * abs(sum(delay_days)) + count(delay_days)) // (2 * count(delay_days))) as double) / 10 end as avg_delay_days,
       cast(quantile_cont(transit_days, 0.5) as double) as median_transit_days,
       cast(quantile_cont(transit_days, 0.95) as double) as p95_transit_days
from e where carrier is not null and transit_days is not null
group by order_week, country, carrier, is_member_order
