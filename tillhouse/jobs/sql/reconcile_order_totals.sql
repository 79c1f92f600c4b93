select
    order_id, total_amount, lines_total, payments_total,
    lines_total is not distinct from total_amount as lines_ok,
    payments_total is not distinct from total_amount as payments_ok
from src_orders
left join (
    select order_id, sum(quantity * unit_price::decimal(21, 2)) as lines_total from src_order_items group by 1
) using (order_id)
left join (select order_id, sum(amount) as payments_total from src_payments group by 1) using (order_id)
where not lines_ok or not payments_ok
