-- Pairs of one customer's memberships whose spans share a day (open spans end 2025-06-30).
with m as (select distinct membership_id, customer_id, started_at as s,
                  coalesce(ended_at, date '2025-06-30') as e from memberships)
select a.membership_id as first_membership_id, b.membership_id as second_membership_id, a.customer_id,
       greatest(a.s, b.s) as overlap_start, least(a.e, b.e) as overlap_end
from m a join m b on a.customer_id = b.customer_id and a.membership_id < b.membership_id
where a.s <= a.e and b.s <= b.e and greatest(a.s, b.s) <= least(a.e, b.e)
