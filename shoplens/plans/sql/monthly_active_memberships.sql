-- Memberships with a monthly tick per calendar month and plan.
with t as @membership_month_ticks@
select tick_month as report_month, plan_name, count(distinct membership_id) as active_members_count
from t group by tick_month, plan_name
