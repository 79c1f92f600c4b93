select
    timezone('UTC', _extracted_at)::date as landing_day, count(*) as n_records,
    count(payment_date) / count(*) as not_null_proportion
from raw_payments group by 1 having count(payment_date) < 0.6 * count(*)
