select 'quantity_range' as rule_name, _raw_id, order_item_id, order_id, product_id, quantity, unit_price
from raw_order_items where quantity not between 1 and 100
union all
select 'price_positive', _raw_id, order_item_id, order_id, product_id, quantity, unit_price
from raw_order_items where unit_price <= 0
