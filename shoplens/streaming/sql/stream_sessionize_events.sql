-- Sessions of customers, as the batch session model computes them.
select customer_id, session_start, session_end, total_events, purchases, furthest_stage
from @session_funnel@ where customer_id is not null
