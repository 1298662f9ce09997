-- Fee income per calendar month and plan from monthly membership ticks (as of 2025-06-30).
with t as @membership_month_ticks@,
m as (select distinct membership_id, monthly_fee from memberships)
select t.tick_month as billing_month, t.plan_name, count(*) as billed_memberships,
       cast(sum(m.monthly_fee) as decimal(25,2)) as fee_revenue,
       count(*) filter (where m.monthly_fee is null) as ticks_without_fee
from t join m on m.membership_id = t.membership_id
group by 1, 2
