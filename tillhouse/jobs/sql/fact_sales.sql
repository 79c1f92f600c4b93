-- uses: sold_lines, payments_per_order
-- The constant is the key of a null id.
select
    md5(order_item_id::text) as sales_key, order_id, order_item_id,
    coalesce(md5(customer_id::text), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') as customer_key,
    coalesce(md5(product_id::text), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') as product_key,
    strftime(order_date, '%Y%m%d')::int as date_key,
    quantity, unit_price, line_amount, payment_method, payment_status
from sold_lines left join payments_per_order using (order_id)
