-- Orphan and null references for every link between the raw tables.
select *, case when orphan_rows = 0 then 'pass' else 'fail' end as status from (
select 'web_events.customer_id' as child, 'customers.customer_id' as parent,
  count(*) filter (where c.customer_id is not null and c.customer_id not in (select customer_id from customers where customer_id is not null)) as orphan_rows,
  count(*) filter (where c.customer_id is null) as null_rows
from (select distinct * from web_events) c
union all
select 'shop_orders.customer_id' as child, 'customers.customer_id' as parent,
  count(*) filter (where c.customer_id is not null and c.customer_id not in (select customer_id from customers where customer_id is not null)) as orphan_rows,
  count(*) filter (where c.customer_id is null) as null_rows
from (select distinct * from shop_orders) c
union all
select 'memberships.customer_id' as child, 'customers.customer_id' as parent,
  count(*) filter (where c.customer_id is not null and c.customer_id not in (select customer_id from customers where customer_id is not null)) as orphan_rows,
  count(*) filter (where c.customer_id is null) as null_rows
from (select distinct * from memberships) c
union all
select 'order_items.order_id' as child, 'shop_orders.order_id' as parent,
  count(*) filter (where c.order_id is not null and c.order_id not in (select order_id from shop_orders where order_id is not null)) as orphan_rows,
  count(*) filter (where c.order_id is null) as null_rows
from (select distinct * from order_items) c
union all
select 'deliveries.order_id' as child, 'shop_orders.order_id' as parent,
  count(*) filter (where c.order_id is not null and c.order_id not in (select order_id from shop_orders where order_id is not null)) as orphan_rows,
  count(*) filter (where c.order_id is null) as null_rows
from (select distinct * from deliveries) c
union all
select 'order_returns.order_id' as child, 'shop_orders.order_id' as parent,
  count(*) filter (where c.order_id is not null and c.order_id not in (select order_id from shop_orders where order_id is not null)) as orphan_rows,
  count(*) filter (where c.order_id is null) as null_rows
from (select distinct * from order_returns) c
union all
select 'membership_benefits.order_id' as child, 'shop_orders.order_id' as parent,
  count(*) filter (where c.order_id is not null and c.order_id not in (select order_id from shop_orders where order_id is not null)) as orphan_rows,
  count(*) filter (where c.order_id is null) as null_rows
from (select distinct * from membership_benefits) c
union all
select 'order_items.product_id' as child, 'products.product_id' as parent,
  count(*) filter (where c.product_id is not null and c.product_id not in (select product_id from products where product_id is not null)) as orphan_rows,
  count(*) filter (where c.product_id is null) as null_rows
from (select distinct * from order_items) c
union all
select 'order_returns.order_item_id' as child, 'order_items.order_item_id' as parent,
  count(*) filter (where c.order_item_id is not null and c.order_item_id not in (select order_item_id from order_items where order_item_id is not null)) as orphan_rows,
  count(*) filter (where c.order_item_id is null) as null_rows
from (select distinct * from order_returns) c
union all
select 'membership_benefits.membership_id' as child, 'memberships.membership_id' as parent,
  count(*) filter (where c.membership_id is not null and c.membership_id not in (select membership_id from memberships where membership_id is not null)) as orphan_rows,
  count(*) filter (where c.membership_id is null) as null_rows
from (select distinct * from membership_benefits) c
)
