-- Delivered revenue by month, country and category, with all subtotals.
with l as (
  select date_trunc('month', i.order_date)::date as order_month, c.country, i.*
  from @order_items_enriched@ i left join customers c on c.customer_id = i.customer_id where i.order_status = 'delivered')
select order_month, country, category, grouping(order_month) = 1 as all_months, grouping(country) = 1 as all_countries,
       grouping(category) = 1 as all_categories, count(distinct order_id) as order_count,
       count(distinct customer_id) as buyers, cast(sum(quantity) as bigint) as units_sold,
       cast(sum(line_total) as decimal(31,2)) as revenue
from l group by cube (order_month, country, category) having count(*) > 0
