-- uses: stg_order_items, stg_orders
select l.*, o.customer_id, o.order_date, (l.quantity * l.unit_price::decimal(21, 2))::decimal(21, 2) as line_amount
from stg_order_items l join stg_orders o using (order_id)
