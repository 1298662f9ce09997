-- Returns with their processing time.
select distinct return_id, order_id, order_item_id, initiated_at, received_at, reason, refund_amount,
       cast(received_at - initiated_at as integer) as processing_days
from order_returns
