-- First-column values held by more than one row, per raw table.
select 'customers' as table_name, cast(customer_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from customers where customer_id is not null group by all) g
group by customer_id having sum(n) > 1
union all
select 'products' as table_name, cast(product_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from products where product_id is not null group by all) g
group by product_id having sum(n) > 1
union all
select 'web_events' as table_name, cast(event_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from web_events where event_id is not null group by all) g
group by event_id having sum(n) > 1
union all
select 'shop_orders' as table_name, cast(order_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from shop_orders where order_id is not null group by all) g
group by order_id having sum(n) > 1
union all
select 'order_items' as table_name, cast(order_item_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from order_items where order_item_id is not null group by all) g
group by order_item_id having sum(n) > 1
union all
select 'deliveries' as table_name, cast(delivery_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from deliveries where delivery_id is not null group by all) g
group by delivery_id having sum(n) > 1
union all
select 'order_returns' as table_name, cast(return_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from order_returns where return_id is not null group by all) g
group by return_id having sum(n) > 1
union all
select 'memberships' as table_name, cast(membership_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from memberships where membership_id is not null group by all) g
group by membership_id having sum(n) > 1
union all
select 'membership_benefits' as table_name, cast(benefit_id as varchar) as key_value, sum(n) as occurrences, count(*) as distinct_versions
from (select *, count(*) as n from membership_benefits where benefit_id is not null group by all) g
group by benefit_id having sum(n) > 1
