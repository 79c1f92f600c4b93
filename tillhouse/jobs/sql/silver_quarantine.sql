-- uses: stg_customers, stg_products, stg_orders, stg_order_items, stg_payments
with customers as (
    select customer_id, if(email is null, 'email.not_null', 'accepted') as verdict from stg_customers
), products as (
    select product_id, if(price is null, 'price.not_null', 'accepted') as verdict from stg_products
), judged_orders as (
    select order_id, case
        when customer_id is null then 'customer_id.not_null'
        when status not in ('COMPLETED', 'PENDING', 'CANCELLED', 'RETURNED') then 'status.accepted_values'
        when customer_id not in (select customer_id from customers where verdict = 'accepted')
            then 'customer_id.relationships'
        else 'accepted'
    end as verdict
    from stg_orders
)
select model, verdict, count(*) as n_records
from (
    select 'stg_customers' as model, verdict from customers
    union all select 'stg_products', verdict from products
    union all select 'stg_orders', verdict from judged_orders
    union all
    select 'stg_order_items', case
        when order_id is null then 'order_id.not_null'
        when product_id is null then 'product_id.not_null'
        when order_id not in (select order_id from judged_orders where verdict = 'accepted')
            then 'order_id.relationships'
        when product_id not in (select product_id from products where verdict = 'accepted')
            then 'product_id.relationships'
        else 'accepted'
    end
    from stg_order_items
    union all
    select 'stg_payments', case
        when order_id is null then 'order_id.not_null'
        when payment_method not in ('CARD', 'PAYPAL', 'BANK_TRANSFER', 'CASH') then 'payment_method.accepted_values'
        when payment_status not in ('PAID', 'PENDING', 'REFUNDED') then 'payment_status.accepted_values'
        when order_id not in (select order_id from judged_orders where verdict = 'accepted')
            then 'order_id.relationships'
        else 'accepted'
    end
    from stg_payments
)
group by all
