select timezone('UTC', _extracted_at)::date as landing_day, count(*) as n_records
from raw_customers group by 1 having bool_and(phone is null)
