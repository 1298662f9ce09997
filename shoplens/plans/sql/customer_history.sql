-- Versions of each customer over two full loads, with the dates between which they held.
with a as (select * from customers), b as (select * from customers_later),
kept as (select * from a intersect select * from b)
select *, date '2025-06-30' as valid_from, cast(null as date) as valid_to from kept
union all
select *, date '2025-06-30', date '2025-07-31' from (select * from a except select * from kept)
union all
select *, date '2025-07-31', cast(null as date) from (select * from b except select * from kept)
