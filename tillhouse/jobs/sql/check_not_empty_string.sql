select column_name, _raw_id, customer_id, checked = '' as empty_untrimmed
from raw_customers unpivot (checked for column_name in (first_name, last_name, email, phone, city, country))
where trim(checked, ' ') = ''
