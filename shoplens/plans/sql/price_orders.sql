-- Orders priced from their lines with the member discount and shipping upgrade.
with o as (select distinct * from shop_orders), i as (select distinct * from order_items),
t as (select order_id, cast(sum(quantity * unit_price) as decimal(31,2)) as computed_total from i
      where quantity is not null and unit_price is not null group by order_id),
mem as (select distinct order_id from @order_membership_matches@),
x as (select o.order_id, o.shipping_method, t.computed_total, mem.order_id is not null as is_member
      from o left join t on t.order_id = o.order_id left join mem on mem.order_id = o.order_id),
y as (select *, cast(case when computed_total is null then null
                          when is_member then round(computed_total * 0.10, 2) else 0 end as decimal(31,2)) as discount
      from x)
select order_id, computed_total, is_member, discount,
       case when is_member and shipping_method = 'standard' then 'standard_free' else shipping_method end as shipping_method,
       computed_total - discount as net_total
from y
