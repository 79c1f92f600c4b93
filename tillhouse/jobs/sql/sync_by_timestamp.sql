-- uses: newest_orders
with extracted as (from src_orders where coalesce(updated_at >= (select max(updated_at) from raw_orders), true))
select
    order_id, customer_id, order_date, status, total_amount::decimal(38, 10) as total_amount, updated_at,
    if(order_id in (select order_id from newest_orders), 'updated', 'inserted') as action
from extracted
union all
select order_id, customer_id, order_date, status, total_amount, updated_at, 'kept'
from newest_orders anti join extracted using (order_id)
