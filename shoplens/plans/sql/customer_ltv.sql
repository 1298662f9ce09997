-- Lifetime value per ordering customer with a 30-day run rate.
with s as @customer_order_summary@,
m as (select distinct * from memberships),
act as (select customer_id, bool_or(status = 'active') as active from m group by customer_id),
c as (select s.*, cast(s.lifetime_revenue * 100 as hugeint) as cents from s where lifetime_orders > 0)
select c.customer_id, c.country, c.registration_date, c.signup_cohort, c.lifetime_orders, c.lifetime_revenue,
       c.avg_order_value, c.first_order_date, c.last_order_date, c.completed_orders, c.cancelled_orders,
       c.lifetime_returns, c.customer_segment, c.customer_lifespan_days,
       coalesce(act.active, false) as is_active_member,
       cast(sign(c.cents) * ((2 * abs(c.cents) + c.lifetime_orders) // (2 * c.lifetime_orders)) as double) / 100 as revenue_per_order,
       case when coalesce(c.customer_lifespan_days, 0) = 0 then cast(c.lifetime_revenue as double)
            else cast(sign(c.cents) * ((2 * abs(c.cents * 30) + c.customer_lifespan_days) // (2 * c.customer_lifespan_days)) as double) / 100
       end as monthly_revenue_run_rate
from c left join act on act.customer_id = c.customer_id
