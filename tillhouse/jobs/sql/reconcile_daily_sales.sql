-- uses: sold_lines
with lines as (
    select true as in_source, order_date, quantity, unit_price from src_order_items join src_orders using (order_id)
    union all
    select false, order_date, quantity, unit_price from sold_lines
), entries as (
    select
        in_source, strftime(order_date, '%Y%m%d')::int as date_key, unnest(['lines', 'units', 'sales']) as measure,
        unnest([1, quantity, quantity * unit_price::decimal(21, 2)]) as amount
    from lines
)
select
    date_key, measure,
    coalesce(sum(amount) filter (in_source), 0) as source_value,
    coalesce(sum(amount) filter (not in_source), 0) as target_value,
    target_value - source_value as difference,
    difference = 0 and count(distinct in_source) = 2 as ok
from entries
group by date_key, measure
