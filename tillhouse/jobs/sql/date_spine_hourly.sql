select timezone('UTC', start) as date_hour, count(order_id) as changed_orders
from range(timestamp '2023-01-01', timestamp '2025-01-01', interval 1 hour) hours (start)
left join src_orders on date_trunc('hour', timezone('UTC', updated_at)) = start
group by start
