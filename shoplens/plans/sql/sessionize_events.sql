-- Every distinct event tagged with its customer's session number (gap 1,800 s).
with ev as (select distinct event_id, customer_id, event_name, event_timestamp from web_events),
lagged as (
  select *, lag(event_timestamp) over (partition by customer_id order by event_timestamp) as prev from ev),
numbered as (
  select *, sum(case when prev is null or date_diff('microsecond', prev, event_timestamp) > 1800000000
                     then 1 else 0 end)
            over (partition by customer_id order by event_timestamp
                  range between unbounded preceding and current row) as n from lagged)
select event_id, customer_id, event_name, event_timestamp,
       case when customer_id is not null then cast(n as bigint) end as session_number,
       customer_id || '-' || cast(n as varchar) as session_id
from numbered
