select any_value(side) as side, order_id, num_rows
from (
    select 'orders' as side, order_id, count(*) as num_rows from src_orders group by order_id
    union all
    select 'payments', order_id, count(*) from src_payments group by order_id
)
group by order_id, num_rows having count(*) = 1
