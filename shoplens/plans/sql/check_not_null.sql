-- Null counts of every declared not-null column.
select *, case when null_rows = 0 then 'pass' else 'fail' end as status from (
select 'customers' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as null_rows from customers
union all
select 'products' as table_name, 'product_id' as column_name, count(*) filter (where product_id is null) as null_rows from products
union all
select 'web_events' as table_name, 'event_id' as column_name, count(*) filter (where event_id is null) as null_rows from web_events
union all
select 'shop_orders' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as null_rows from shop_orders
union all
select 'shop_orders' as table_name, 'total_amount' as column_name, count(*) filter (where total_amount is null) as null_rows from shop_orders
union all
select 'shop_orders' as table_name, 'discount_amount' as column_name, count(*) filter (where discount_amount is null) as null_rows from shop_orders
union all
select 'order_items' as table_name, 'order_item_id' as column_name, count(*) filter (where order_item_id is null) as null_rows from order_items
union all
select 'order_items' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as null_rows from order_items
union all
select 'deliveries' as table_name, 'delivery_id' as column_name, count(*) filter (where delivery_id is null) as null_rows from deliveries
union all
select 'deliveries' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as null_rows from deliveries
union all
select 'order_returns' as table_name, 'return_id' as column_name, count(*) filter (where return_id is null) as null_rows from order_returns
union all
select 'memberships' as table_name, 'membership_id' as column_name, count(*) filter (where membership_id is null) as null_rows from memberships
union all
select 'memberships' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as null_rows from memberships
union all
select 'membership_benefits' as table_name, 'benefit_id' as column_name, count(*) filter (where benefit_id is null) as null_rows from membership_benefits
)
