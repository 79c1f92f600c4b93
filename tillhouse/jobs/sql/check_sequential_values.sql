select order_item_id, lag(order_item_id) over (order by order_item_id) as previous_order_item_id
from raw_order_items
where order_item_id is not null
qualify order_item_id::hugeint - previous_order_item_id != 1
