-- Customers that never placed an order.
select distinct * from customers c
where not exists (select 1 from shop_orders o where o.customer_id = c.customer_id)
