-- Category revenue per day against the median of the same weekday in the twelve weeks before.
with l as (select category, order_date, line_total from @order_items_enriched@ where order_status = 'delivered'),
c as (select unnest(generate_series((select min(order_date) from l), (select max(order_date) from l), interval 1 day))::date as order_date),
d as (
  select k.category, c.order_date, cast(coalesce(sum(l.line_total), 0) as decimal(18,2)) as revenue
  from (select distinct category from l) k cross join c
  left join l on l.category is not distinct from k.category and l.order_date = c.order_date group by all),
b as (
  select d.category, d.order_date, d.revenue, e.revenue as earlier
  from d join d e on e.category is not distinct from d.category
    and e.order_date < d.order_date and e.order_date >= d.order_date - 84 and (d.order_date - e.order_date) % 7 = 0),
m as (select category, order_date, revenue, median(cast(earlier as double)) as expected, list(earlier) as earlier
      from b group by all having count(*) = 12),
s as (select m.*, (select median(abs(x - expected)) from (select unnest(earlier) as x)) as spread from m)
select category, order_date, revenue, expected, spread,
       round(0.6745 * abs(revenue - expected), 7) > round(5 * spread, 7) as is_anomaly
from s
