select distinct on (order_item_id)
    order_item_id, order_id, product_id, quantity::int as quantity,
    round(unit_price, 2)::decimal(10, 2) as unit_price
from raw_order_items
where order_item_id is not null
order by order_item_id, _extracted_at desc, _raw_id desc
