-- unique and not_null assertions on the first column of each raw table.
select *, case when failures = 0 then 'pass' else 'fail' end as status from (
select 'customers' as table_name, 'unique' as test_name, 'customer_id' as column_name,
  (select count(*) from (select customer_id from customers where customer_id is not null group by customer_id having count(*) > 1)) as failures
union all
select 'customers', 'not_null', 'customer_id', (select count(*) from customers where customer_id is null)
union all
select 'products' as table_name, 'unique' as test_name, 'product_id' as column_name,
  (select count(*) from (select product_id from products where product_id is not null group by product_id having count(*) > 1)) as failures
union all
select 'products', 'not_null', 'product_id', (select count(*) from products where product_id is null)
union all
select 'web_events' as table_name, 'unique' as test_name, 'event_id' as column_name,
  (select count(*) from (select event_id from web_events where event_id is not null group by event_id having count(*) > 1)) as failures
union all
select 'web_events', 'not_null', 'event_id', (select count(*) from web_events where event_id is null)
union all
select 'shop_orders' as table_name, 'unique' as test_name, 'order_id' as column_name,
  (select count(*) from (select order_id from shop_orders where order_id is not null group by order_id having count(*) > 1)) as failures
union all
select 'shop_orders', 'not_null', 'order_id', (select count(*) from shop_orders where order_id is null)
union all
select 'order_items' as table_name, 'unique' as test_name, 'order_item_id' as column_name,
  (select count(*) from (select order_item_id from order_items where order_item_id is not null group by order_item_id having count(*) > 1)) as failures
union all
select 'order_items', 'not_null', 'order_item_id', (select count(*) from order_items where order_item_id is null)
union all
select 'deliveries' as table_name, 'unique' as test_name, 'delivery_id' as column_name,
  (select count(*) from (select delivery_id from deliveries where delivery_id is not null group by delivery_id having count(*) > 1)) as failures
union all
select 'deliveries', 'not_null', 'delivery_id', (select count(*) from deliveries where delivery_id is null)
union all
select 'order_returns' as table_name, 'unique' as test_name, 'return_id' as column_name,
  (select count(*) from (select return_id from order_returns where return_id is not null group by return_id having count(*) > 1)) as failures
union all
select 'order_returns', 'not_null', 'return_id', (select count(*) from order_returns where return_id is null)
union all
select 'memberships' as table_name, 'unique' as test_name, 'membership_id' as column_name,
  (select count(*) from (select membership_id from memberships where membership_id is not null group by membership_id having count(*) > 1)) as failures
union all
select 'memberships', 'not_null', 'membership_id', (select count(*) from memberships where membership_id is null)
union all
select 'membership_benefits' as table_name, 'unique' as test_name, 'benefit_id' as column_name,
  (select count(*) from (select benefit_id from membership_benefits where benefit_id is not null group by benefit_id having count(*) > 1)) as failures
union all
select 'membership_benefits', 'not_null', 'benefit_id', (select count(*) from membership_benefits where benefit_id is null)
)
