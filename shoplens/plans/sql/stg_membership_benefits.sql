-- Benefit uses with the date of use.
select distinct benefit_id, membership_id, benefit_type, used_at, order_id,
       cast(used_at as date) as used_date
from membership_benefits
