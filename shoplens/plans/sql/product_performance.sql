-- Delivered sales per product; each return charged to every product of its order.
with l as @order_items_enriched@,
i as (select distinct * from order_items),
r as (select distinct * from order_returns),
p as (select distinct * from products),
sales as (
  select product_id, count(distinct order_id) as orders_containing_product,
         cast(sum(quantity) as bigint) as units, sum(line_total) as total_revenue,
         avg(unit_price) as avg_selling_price, count(distinct customer_id) as unique_buyers,
         min(order_date) as first_sold_date, max(order_date) as last_sold_date
  from l where order_status = 'delivered' group by product_id),
rc as (select i.product_id, count(*) as return_count from r join i on i.order_id = r.order_id group by i.product_id)
select s.product_id, p.brand, p.category, p.subcategory, s.orders_containing_product,
       s.units as total_units_sold, cast(s.total_revenue as decimal(31,2)) as total_revenue,
       cast(s.avg_selling_price as double) as avg_selling_price, s.unique_buyers,
       s.first_sold_date, s.last_sold_date,
       cast(coalesce(rc.return_count, 0) as bigint) as return_count,
       case when s.units > 0 then cast((20000 * coalesce(rc.return_count, 0) + s.units) // (2 * s.units) as double) / 100 end as return_rate,
       case when s.unique_buyers > 0 then
         cast(sign(cast(s.total_revenue * 100 as hugeint)) * ((2 * abs(cast(s.total_revenue * 100 as hugeint)) + s.unique_buyers) // (2 * s.unique_buyers)) as double) / 100
       end as revenue_per_buyer
from sales s left join rc on rc.product_id = s.product_id left join p on p.product_id = s.product_id
