-- uses: sync_blind_spots
select
    order_id, customer_id, order_date, status, total_amount::decimal(38, 10) as total_amount, updated_at,
    problem as repaired
from src_orders left join sync_blind_spots using (order_id)
