-- The daily funnel over the whole table.
select * from @conversion_funnel_daily@
