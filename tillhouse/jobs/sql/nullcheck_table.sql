select * replace (
    nullif(_raw_id, '') as _raw_id, nullif(_meta, '') as _meta, nullif(city, '') as city,
    nullif(email, '') as email, nullif(phone, '') as phone, nullif(country, '') as country,
    nullif(last_name, '') as last_name, nullif(first_name, '') as first_name
)
from raw_customers
