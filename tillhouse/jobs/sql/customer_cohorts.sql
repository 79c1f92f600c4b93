-- uses: sold_lines, stg_customers
select
    cohort_month, date_diff('month', cohort_month, order_date)::int as months_since, cohort_size,
    count(distinct customer_id) as buyers, coalesce(sum(line_amount), 0) as sales_amount
from sold_lines join (
    select
        customer_id, date_trunc('month', signup_date)::date as cohort_month,
        count(*) over (partition by date_trunc('month', signup_date)) as cohort_size
    from stg_customers
) using (customer_id)
where order_date is not null and cohort_month is not null
group by 1, 2, 3
