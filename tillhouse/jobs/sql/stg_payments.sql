select distinct on (payment_id)
    payment_id, order_id, upper(trim(payment_method, ' ')) as payment_method,
    round(amount, 2)::decimal(12, 2) as amount, upper(trim(payment_status, ' ')) as payment_status,
    payment_date, updated_at
from raw_payments
where payment_id is not null
order by payment_id, updated_at desc nulls last, _extracted_at desc, _raw_id desc
