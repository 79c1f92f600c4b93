-- uses: sold_lines, dim_date
select
    grain, date_trunc(grain, "date")::date as period_start, coalesce(sum(line_amount), 0) as sales_amount,
    count(distinct order_id) as order_count
from (select "date", unnest(['day', 'month', 'quarter', 'year']) as grain from dim_date)
left join sold_lines on order_date = "date"
group by 1, 2
