select * from (
    select 'src_orders' as source_relation, * from src_orders
    union all by name
    select
        'raw_orders' as source_relation,
        * exclude (_raw_id, _meta, _generation_id) replace (round(total_amount, 2)::decimal(12, 2) as total_amount)
    from raw_orders
    union all by name
    select 'src_payments' as source_relation, * from src_payments
)
where order_id is not null
