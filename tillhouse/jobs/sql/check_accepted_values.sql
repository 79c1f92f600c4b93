select upper(trim(payment_method, ' ')) as value_field, count(*) as n_records
from raw_payments group by 1 having value_field not in ('CARD', 'PAYPAL', 'BANK_TRANSFER', 'CASH')
