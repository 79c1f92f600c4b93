select
    _raw_id as record_id, _extracted_at as landed_at, city as cust_city, country as cust_country,
    last_name as cust_last_name, first_name as cust_first_name, updated_at as cust_updated_at,
    customer_id as cust_customer_id, signup_date as cust_signup_date
from raw_customers
