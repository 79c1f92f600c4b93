select order_id, updated_at, count(*) as n_records from raw_orders group by all having n_records > 1
