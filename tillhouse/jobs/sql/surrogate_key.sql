-- The long text is what stands for a null in a key.
select
    _raw_id,
    md5(array_to_string([coalesce(f, '_dbt_utils_surrogate_key_null_') for f in fields], '-')) as row_key,
    md5(array_to_string([coalesce(f, '') for f in fields], '-')) as legacy_key
from (select _raw_id, [customer_id::text, email, city, signup_date::text] as fields from raw_customers)
