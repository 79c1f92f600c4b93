-- uses: stg_customers, stg_products, sold_lines
with source as (
    select 'customers' as measure, count(*)::decimal(38, 2) as source_value from src_customers
    union all
    select unnest(['products', 'list_prices']), unnest([count(*), coalesce(sum(price), 0)]) from src_products
    union all
    select unnest(['lines', 'orders', 'units', 'sales']), unnest([
        count(*), count(distinct order_id), coalesce(sum(quantity), 0)::bigint,
        coalesce(sum(quantity * unit_price::decimal(21, 2)), 0)
    ])
    from src_order_items
), target as (
    select 'customers' as measure, count(*)::decimal(38, 2) as target_value from stg_customers
    union all
    select unnest(['products', 'list_prices']), unnest([count(*), coalesce(sum(price), 0)]) from stg_products
    union all
    select unnest(['lines', 'orders', 'units', 'sales']), unnest([
        count(*), count(distinct order_id), coalesce(sum(quantity), 0)::bigint, coalesce(sum(line_amount), 0)
    ])
    from sold_lines
)
select *, target_value - source_value as difference, target_value = source_value as ok
from source join target using (measure)
