-- Session conversion by the customer's acquisition channel and country.
with s as @session_funnel@,
c as (select distinct * from customers),
j as (select c.acquisition_channel, c.country, s.* from s left join c on c.customer_id = s.customer_id
      where s.session_id is not null)
select acquisition_channel, country, count(*) as sessions,
       count(*) filter (where reached_add_to_cart) as cart_sessions,
       count(*) filter (where reached_purchase) as purchase_sessions,
       cast((20000 * count(*) filter (where reached_purchase) + count(*)) // (2 * count(*)) as double) / 100 as conversion_rate,
       avg(total_events) as avg_events
from j group by acquisition_channel, country
