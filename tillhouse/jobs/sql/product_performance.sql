-- uses: sold_lines, stg_products
select
    if(grouping(product_id) = 0, 'product', 'category') as grain, category, product_id, product_name,
    coalesce(sum(line_amount), 0) as sales_amount, coalesce(sum(quantity), 0)::bigint as units,
    count(distinct order_id) as order_count
from stg_products left join sold_lines using (product_id)
group by grouping sets ((category, product_id, product_name), (category))
