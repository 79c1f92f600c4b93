-- uses: sold_lines
with days as (
    select distinct on (product_id, valid_from)
        product_id,
        (date '1970-01-01' + floor(epoch_us(updated_at) / 86400000000)::int) as valid_from,
        round(price, 2)::decimal(10, 2) as list_price
    from raw_products
    where product_id is not null and updated_at is not null
    order by product_id, valid_from, updated_at desc, _extracted_at desc, _raw_id desc
),
changes as (
    select * from days
    window in_time as (partition by product_id order by valid_from)
    qualify row_number() over in_time = 1 or list_price is distinct from lag(list_price) over in_time
),
periods as (
    select *, lead(valid_from) over (partition by product_id order by valid_from) as valid_to from changes
)
select
    periods.product_id, valid_from, valid_to, list_price,
    coalesce(sum(quantity), 0)::bigint as units,
    coalesce(sum(line_amount), 0) as sales_amount,
    coalesce(sum(quantity * (list_price - unit_price)::decimal(22, 2)), 0) as discount_amount
from periods left join sold_lines
    on periods.product_id = sold_lines.product_id
    and order_date >= valid_from and order_date < coalesce(valid_to, 'infinity'::date)
group by all
