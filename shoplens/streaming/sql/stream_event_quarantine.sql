-- Distinct events failing a check, with the first failing reason.
with e as (select distinct * from web_events),
r as (select *, case when event_name is null or event_name not in ('account_registered', 'page_view', 'product_viewed',
                        'added_to_cart', 'checkout_started', 'payment_submitted', 'order_confirmed') then 'bad_event_name'
                     when customer_id is null then 'missing_customer'
                     when properties is not null and not json_valid(properties) then 'bad_properties' end as reason
      from e)
select event_id, reason, event_name, customer_id, properties from r where reason is not null
