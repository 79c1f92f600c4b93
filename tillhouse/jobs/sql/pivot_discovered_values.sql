with lines as (
    select
        trim(brand, ' ') as brand,
        'units_' || regexp_replace(
            regexp_replace(lower(trim(category, ' ')), '[ -]+', '_', 'g'), '\W', '', 'g'
        ) as column_name,
        quantity
    from src_order_items join src_products using (product_id)
    where column_name != 'units_'
)
select brand, column_name, sum(quantity)::bigint as units
from (from lines union all select distinct brand, unnest((select list(distinct column_name) from lines)), 0 from lines)
group by all
