-- uses: sold_lines, stg_customers
select
    year(order_date)::int as "year", quarter(order_date)::int as "quarter", country, city,
    coalesce(sum(line_amount), 0) as sales_amount, count(distinct order_id) as order_count,
    count(distinct c.customer_id) as buyers
from sold_lines l left join stg_customers c on l.customer_id = c.customer_id
group by 1, 2, 3, 4
