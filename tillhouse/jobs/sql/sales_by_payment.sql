-- uses: sold_lines, payments_per_order
select
    date_trunc('month', order_date)::date as order_month, payment_method, count(distinct order_id) as order_count,
    coalesce(sum(line_amount), 0) as gross_sales,
    coalesce(sum(line_amount) filter (payment_status = 'PAID'), 0) as paid_sales,
    coalesce(sum(line_amount) filter (payment_status = 'PENDING'), 0) as pending_sales,
    coalesce(sum(line_amount) filter (payment_status = 'REFUNDED'), 0) as refunded_sales,
    gross_sales - paid_sales - pending_sales - refunded_sales as unsettled_sales
from sold_lines left join payments_per_order using (order_id)
group by 1, 2
