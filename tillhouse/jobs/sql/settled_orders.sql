select
    order_id,
    coalesce(sum(quantity * coalesce(price, unit_price)::decimal(21, 2)), total_amount)::decimal(12, 2) as amount,
    count(*) filter (price != unit_price) as repriced_lines,
    case lower(trim(status, ' ')) when 'completed' then 'paid' when 'pending' then 'pending' else 'refunded' end
        as payment_status
from src_orders left join (from src_order_items left join src_products using (product_id)) using (order_id)
group by order_id, total_amount, status
