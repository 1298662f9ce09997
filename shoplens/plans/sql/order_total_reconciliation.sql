-- Orders whose stated total differs from the sum of their lines.
with o as (select distinct * from shop_orders), i as (select distinct * from order_items),
l as (select order_id, cast(sum(quantity * unit_price) filter (where quantity is not null and unit_price is not null) as decimal(31,2)) as lines_total,
             count(*) as line_count from i group by order_id)
select o.order_id, o.total_amount, l.lines_total, coalesce(l.line_count, 0) as line_count,
       o.total_amount - l.lines_total as difference
from o left join l on l.order_id = o.order_id
where o.total_amount is distinct from l.lines_total
