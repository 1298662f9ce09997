-- unique and not_null assertions on the key of each model.
select *, case when failures = 0 then 'pass' else 'fail' end as status from (
select 'orders_enriched' as model, 'order_id' as column_name, 'unique' as test_name,
  (select count(*) from (select order_id from @orders_enriched@ where order_id is not null group by order_id having count(*) > 1)) as failures
union all
select 'orders_enriched', 'order_id', 'not_null', (select count(*) from @orders_enriched@ where order_id is null)
union all
select 'order_items_enriched' as model, 'order_item_id' as column_name, 'unique' as test_name,
  (select count(*) from (select order_item_id from @order_items_enriched@ where order_item_id is not null group by order_item_id having count(*) > 1)) as failures
union all
select 'order_items_enriched', 'order_item_id', 'not_null', (select count(*) from @order_items_enriched@ where order_item_id is null)
union all
select 'customer_order_summary' as model, 'customer_id' as column_name, 'unique' as test_name,
  (select count(*) from (select customer_id from @customer_order_summary@ where customer_id is not null group by customer_id having count(*) > 1)) as failures
union all
select 'customer_order_summary', 'customer_id', 'not_null', (select count(*) from @customer_order_summary@ where customer_id is null)
union all
select 'session_funnel' as model, 'session_id' as column_name, 'unique' as test_name,
  (select count(*) from (select session_id from @session_funnel@ where session_id is not null group by session_id having count(*) > 1)) as failures
union all
select 'session_funnel', 'session_id', 'not_null', (select count(*) from @session_funnel@ where session_id is null)
union all
select 'product_performance' as model, 'product_id' as column_name, 'unique' as test_name,
  (select count(*) from (select product_id from @product_performance@ where product_id is not null group by product_id having count(*) > 1)) as failures
union all
select 'product_performance', 'product_id', 'not_null', (select count(*) from @product_performance@ where product_id is null)
union all
select 'customer_ltv' as model, 'customer_id' as column_name, 'unique' as test_name,
  (select count(*) from (select customer_id from @customer_ltv@ where customer_id is not null group by customer_id having count(*) > 1)) as failures
union all
select 'customer_ltv', 'customer_id', 'not_null', (select count(*) from @customer_ltv@ where customer_id is null)
union all
select 'membership_impact' as model, 'customer_id' as column_name, 'unique' as test_name,
  (select count(*) from (select customer_id from @membership_impact@ where customer_id is not null group by customer_id having count(*) > 1)) as failures
union all
select 'membership_impact', 'customer_id', 'not_null', (select count(*) from @membership_impact@ where customer_id is null)
)
