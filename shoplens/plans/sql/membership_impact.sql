-- Order value as member versus non-member, benefit use and uplift, per ordering customer.
with s as @customer_order_summary@,
e as @orders_enriched@,
m as (select distinct * from memberships),
b as (select distinct * from membership_benefits),
mem as (select customer_id, bool_or(status = 'active') as active, min(started_at) as first_membership_date
        from m group by customer_id),
sp as (
  select customer_id,
         count(*) filter (where is_member_order) as om, count(*) filter (where not is_member_order) as onm,
         cast(sum(net_amount) filter (where is_member_order) * 100 as hugeint) as sm,
         count(net_amount) filter (where is_member_order) as cm,
         cast(sum(net_amount) filter (where not is_member_order) * 100 as hugeint) as sn,
         count(net_amount) filter (where not is_member_order) as cn
  from e group by customer_id),
ben as (
  select m.customer_id, count(*) as total, count(*) filter (where b.benefit_type = 'free_delivery') as fd,
         count(*) filter (where b.benefit_type = 'discount_10pct') as dc
  from b join m on m.membership_id = b.membership_id group by m.customer_id)
select s.customer_id, s.country, s.signup_cohort, s.lifetime_orders, s.lifetime_revenue, s.customer_segment,
       coalesce(mem.active, false) as is_active_member, mem.first_membership_date,
       cast(coalesce(sp.om, 0) as bigint) as orders_as_member, cast(coalesce(sp.onm, 0) as bigint) as orders_as_non_member,
       case when sp.cm > 0 then cast(sign(sp.sm) * ((2 * abs(sp.sm) + sp.cm) // (2 * sp.cm)) as double) / 100 end as avg_order_value_as_member,
       case when sp.cn > 0 then cast(sign(sp.sn) * ((2 * abs(sp.sn) + sp.cn) // (2 * sp.cn)) as double) / 100 end as avg_order_value_as_non_member,
       cast(coalesce(ben.total, 0) as bigint) as total_benefits_used,
       cast(coalesce(ben.fd, 0) as bigint) as free_delivery_used,
       cast(coalesce(ben.dc, 0) as bigint) as discount_used,
       case when sp.cm > 0 and sp.cn > 0 and sp.sn > 0 then
         cast(sign(10000 * (sp.sm * sp.cn - sp.sn * sp.cm))
              * ((2 * abs(10000 * (sp.sm * sp.cn - sp.sn * sp.cm)) + sp.sn * sp.cm) // (2 * sp.sn * sp.cm)) as double) / 100
       end as member_aov_uplift_pct
from s left join mem on mem.customer_id = s.customer_id
       left join sp on sp.customer_id = s.customer_id
       left join ben on ben.customer_id = s.customer_id
where s.lifetime_orders > 0
