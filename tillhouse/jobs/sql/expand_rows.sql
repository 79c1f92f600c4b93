select _raw_id, order_item_id, product_id, unnest(generate_series(1, quantity)) as unit_number
from raw_order_items
