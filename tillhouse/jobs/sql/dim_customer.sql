-- uses: stg_customers
select
    md5(customer_id::text) as customer_key, customer_id,
    coalesce(first_name || ' ' || last_name, first_name, last_name, '') as full_name,
    email, city, country, signup_date
from stg_customers
