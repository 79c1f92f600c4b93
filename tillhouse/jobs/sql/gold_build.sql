-- uses: dim_customer, dim_product, dim_date, fact_sales
select
    model, test[1] as column_name, test[2] as test_name, test[3]::bigint as failures, test[3] = 0 as passed,
    model_rows
from (
    select 'dim_customer' as model, count(*) as model_rows, unnest([
        ('customer_key', 'unique', count(customer_key) - count(distinct customer_key)),
        ('customer_key', 'not_null', count(*) - count(customer_key)),
        ('customer_id', 'unique', count(customer_id) - count(distinct customer_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id))
    ]) as test
    from dim_customer
    union all
    select 'dim_product', count(*), unnest([
        ('product_key', 'unique', count(product_key) - count(distinct product_key)),
        ('product_key', 'not_null', count(*) - count(product_key)),
        ('product_id', 'unique', count(product_id) - count(distinct product_id)),
        ('product_id', 'not_null', count(*) - count(product_id))
    ])
    from dim_product
    union all
    select 'dim_date', count(*), unnest([
        ('date_key', 'unique', count(date_key) - count(distinct date_key)),
        ('date_key', 'not_null', count(*) - count(date_key)),
        ('date', 'not_null', count(*) - count("date"))
    ])
    from dim_date
    union all
    select 'fact_sales', count(*), unnest([
        ('sales_key', 'unique', count(sales_key) - count(distinct sales_key)),
        ('sales_key', 'not_null', count(*) - count(sales_key)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('line_amount', 'not_null', count(*) - count(line_amount)),
        ('customer_key', 'not_null', count(*) - count(f.customer_key)),
        ('customer_key', 'relationships', count(f.customer_key) - count(c.customer_key)),
        ('product_key', 'not_null', count(*) - count(f.product_key)),
        ('product_key', 'relationships', count(f.product_key) - count(p.product_key)),
        ('date_key', 'not_null', count(*) - count(f.date_key)),
        ('date_key', 'relationships', count(f.date_key) - count(d.date_key))
    ])
    from fact_sales f
    left join dim_customer c on f.customer_key = c.customer_key
    left join dim_product p on f.product_key = p.product_key
    left join dim_date d on f.date_key = d.date_key
)
