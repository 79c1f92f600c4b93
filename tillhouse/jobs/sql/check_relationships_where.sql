select payment_id, order_id
from src_payments
where upper(trim(payment_status, ' ')) = 'PAID'
    and order_id not in (select order_id from src_orders where upper(trim(status, ' ')) = 'COMPLETED')
