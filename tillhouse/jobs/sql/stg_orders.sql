-- uses: newest_orders
select
    order_id, customer_id, order_date, upper(trim(status, ' ')) as status,
    round(total_amount, 2)::decimal(12, 2) as total_amount, updated_at
from newest_orders
