-- uses: sold_lines, stg_products
select
    "year", category,
    row_number() over (partition by "year", category order by sales_amount desc, product_id)::int as "position",
    product_id, sales_amount,
    sales_amount::double / nullif(sum(sales_amount) over (partition by "year", category), 0)::double as sales_share
from (
    select year(order_date)::int as "year", category, product_id, coalesce(sum(line_amount), 0) as sales_amount
    from sold_lines join stg_products using (product_id)
    where order_date is not null
    group by 1, 2, 3
)
qualify "position" <= 10
