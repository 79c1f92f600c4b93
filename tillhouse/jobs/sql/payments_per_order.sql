-- uses: stg_payments
select order_id, max(columns('payment_method|payment_status')) from stg_payments group by order_id
