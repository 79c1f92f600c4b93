-- uses: sold_lines, stg_products
select
    year(order_date)::int as "year", month(order_date)::int as "month", category,
    coalesce(sum(line_amount), 0) as sales_amount, coalesce(sum(quantity), 0)::bigint as units,
    count(distinct order_id) as order_count
from sold_lines join stg_products using (product_id)
where order_date is not null
group by 1, 2, 3
