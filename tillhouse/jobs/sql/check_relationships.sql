select _raw_id, order_item_id, product_id as from_field
from raw_order_items anti join raw_products using (product_id)
where product_id is not null
