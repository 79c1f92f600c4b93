select distinct on (customer_id)
    customer_id,
    trim(first_name, ' ') as first_name,
    trim(last_name, ' ') as last_name,
    lower(trim(email, ' ')) as email,
    trim(phone, ' ') as phone,
    array_to_string([upper(word[1]) || lower(word[2:]) for word in split(trim(city, ' '), ' ')], ' ') as city,
    upper(trim(country, ' ')) as country,
    signup_date,
    updated_at
from raw_customers
where customer_id is not null
order by customer_id, updated_at desc nulls last, _extracted_at desc, _raw_id desc
