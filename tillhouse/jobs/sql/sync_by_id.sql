select
    order_item_id, order_id, product_id, quantity::bigint as quantity, unit_price::decimal(38, 10) as unit_price,
    (select max(order_item_id) from raw_order_items) as cursor_before
from src_order_items
where coalesce(order_item_id > (select max(order_item_id) from raw_order_items), true)
