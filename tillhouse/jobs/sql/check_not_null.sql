select column_name, _raw_id, _extracted_at, order_item_id
from (
    select
        *,
        unnest(['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price']) as column_name,
        unnest([order_item_id, order_id, product_id, quantity, unit_price]) as checked
    from raw_order_items
)
where checked is null
