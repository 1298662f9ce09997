-- The ten products with the highest delivered revenue of each month and category.
with s as (
  select date_trunc('month', order_date)::date as order_month, category, product_id,
         cast(sum(quantity) as bigint) as units_sold, cast(sum(line_total) as decimal(31,2)) as revenue
  from @order_items_enriched@ where order_status = 'delivered' group by all having sum(line_total) is not null)
select order_month, category, row_number() over w as sales_rank, product_id, units_sold, revenue
from s window w as (partition by order_month, category order by revenue desc, product_id)
qualify row_number() over w <= 10
