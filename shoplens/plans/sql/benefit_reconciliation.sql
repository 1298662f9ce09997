-- Recorded benefit uses compared with those implied by member orders.
with e as (select distinct order_id, benefit_type from @benefit_ledger@),
r as (select order_id, benefit_type, count(*) as n
      from (select distinct * from membership_benefits) where order_id is not null group by 1, 2),
j as (select coalesce(e.order_id, r.order_id) as order_id, coalesce(e.benefit_type, r.benefit_type) as benefit_type,
             e.order_id is not null as expected, coalesce(r.n, 0) as recorded_count
      from e full outer join r on r.order_id = e.order_id and r.benefit_type = e.benefit_type)
select *, case when expected and recorded_count = 0 then 'missing' when not expected then 'unexpected' else 'repeated' end as status
from j where not expected or recorded_count <> 1
