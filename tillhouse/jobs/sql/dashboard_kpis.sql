-- uses: sold_lines, stg_customers
select
    coalesce(sum(line_amount), 0) as total_sales,
    count(distinct order_id) as total_orders,
    (select count(*) from stg_customers) as total_customers,
    (select count(*) from stg_customers semi join sold_lines using (customer_id)) as buying_customers
from sold_lines
