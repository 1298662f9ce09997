-- Memberships with tenure up to their end or the as-of date 2025-06-30.
select distinct membership_id, customer_id, plan_name, started_at, ended_at, monthly_fee, status,
       cast(coalesce(ended_at, date '2025-06-30') - started_at as integer) as tenure_days
from memberships
