select distinct city as value_field from raw_customers where city in ('n/a', 'Unknown', 'none', 'TEST', '-')
