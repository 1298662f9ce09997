-- Values outside each column's allowed list.
select 'customers' as table_name, 'country' as column_name, country as bad_value, count(*) as rows from customers where country not in ('DE', 'AT', 'CH') group by country
union all
select 'products' as table_name, 'category' as column_name, category as bad_value, count(*) as rows from products where category not in ('fashion', 'electronics', 'home_living') group by category
union all
select 'web_events' as table_name, 'event_name' as column_name, event_name as bad_value, count(*) as rows from web_events where event_name not in ('account_registered', 'page_view', 'product_viewed', 'added_to_cart', 'checkout_started', 'payment_submitted', 'order_confirmed') group by event_name
union all
select 'shop_orders' as table_name, 'status' as column_name, status as bad_value, count(*) as rows from shop_orders where status not in ('delivered', 'shipped', 'cancelled', 'returned') group by status
union all
select 'memberships' as table_name, 'status' as column_name, status as bad_value, count(*) as rows from memberships where status not in ('active', 'cancelled') group by status
union all
select 'membership_benefits' as table_name, 'benefit_type' as column_name, benefit_type as bad_value, count(*) as rows from membership_benefits where benefit_type not in ('free_delivery', 'discount_10pct') group by benefit_type
