-- uses: stg_customers, stg_products, stg_orders, stg_order_items, stg_payments
select
    model, test[1] as column_name, test[2] as test_name, test[3]::bigint as failures, test[3] = 0 as passed,
    model_rows
from (
    select 'stg_customers' as model, count(*) as model_rows, unnest([
        ('customer_id', 'unique', count(customer_id) - count(distinct customer_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('email', 'not_null', count(*) - count(email))
    ]) as test
    from stg_customers
    union all
    select 'stg_products', count(*), unnest([
        ('product_id', 'unique', count(product_id) - count(distinct product_id)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('price', 'not_null', count(*) - count(price))
    ])
    from stg_products
    union all
    select 'stg_orders', count(*), unnest([
        ('order_id', 'unique', count(order_id) - count(distinct order_id)),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('customer_id', 'not_null', count(*) - count(o.customer_id)),
        ('customer_id', 'relationships', count(o.customer_id) - count(c.customer_id)),
        ('status', 'accepted_values',
            count(distinct status) filter (status not in ('COMPLETED', 'PENDING', 'CANCELLED', 'RETURNED')))
    ])
    from stg_orders o left join stg_customers c on o.customer_id = c.customer_id
    union all
    select 'stg_order_items', count(*), unnest([
        ('order_item_id', 'unique', count(order_item_id) - count(distinct order_item_id)),
        ('order_item_id', 'not_null', count(*) - count(order_item_id)),
        ('order_id', 'not_null', count(*) - count(l.order_id)),
        ('order_id', 'relationships', count(l.order_id) - count(o.order_id)),
        ('product_id', 'not_null', count(*) - count(l.product_id)),
        ('product_id', 'relationships', count(l.product_id) - count(p.product_id))
    ])
    from stg_order_items l
    left join stg_orders o on l.order_id = o.order_id
    left join stg_products p on l.product_id = p.product_id
    union all
    select 'stg_payments', count(*), unnest([
        ('payment_id', 'unique', count(payment_id) - count(distinct payment_id)),
        ('payment_id', 'not_null', count(*) - count(payment_id)),
        ('order_id', 'not_null', count(*) - count(p.order_id)),
        ('order_id', 'relationships', count(p.order_id) - count(o.order_id)),
        ('payment_method', 'accepted_values',
            count(distinct payment_method)
                filter (payment_method not in ('CARD', 'PAYPAL', 'BANK_TRANSFER', 'CASH'))),
        ('payment_status', 'accepted_values',
            count(distinct payment_status) filter (payment_status not in ('PAID', 'PENDING', 'REFUNDED')))
    ])
    from stg_payments p left join stg_orders o on p.order_id = o.order_id
)
