-- Parcels, arrivals, on-time share and transit per carrier, warehouse and ship month.
with d as (select distinct *, cast(delivered_at - shipped_at as integer) as transit_days,
                  coalesce(delivered_at <= estimated_delivery_at, false) as is_on_time from deliveries),
g as (select carrier, warehouse_city, cast(date_trunc('month', shipped_at) as date) as ship_month,
             count(*) as parcels, count(*) filter (where delivered_at is not null) as arrived,
             count(*) filter (where delivered_at is not null and is_on_time) as arrived_on_time,
             sum(transit_days) as ts, count(transit_days) as tn
      from d group by 1, 2, 3)
select carrier, warehouse_city, ship_month, parcels, arrived, arrived_on_time,
       case when arrived > 0 then cast((20000 * arrived_on_time + arrived) // (2 * arrived) as double) / 100 end as on_time_rate,
       case when tn > 0 then cast(sign(ts) * ((20 * abs(ts) + tn) // (2 * tn)) as double) / 10 end as avg_transit_days
from g
