select order_item_id as unique_field, count(order_item_id) as n_records
from raw_order_items group by 1 having n_records > 1
