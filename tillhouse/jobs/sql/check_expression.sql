select _raw_id, payment_id, payment_status, payment_date, amount
from raw_payments
where upper(trim(payment_status, ' ')) = 'PAID' and (payment_date is null or amount <= 0)
