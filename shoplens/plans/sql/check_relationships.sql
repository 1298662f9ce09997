-- Order lines whose order does not exist.
select distinct order_item_id, order_id, product_id from order_items i
where order_id is not null and not exists (select 1 from shop_orders o where o.order_id = i.order_id)
