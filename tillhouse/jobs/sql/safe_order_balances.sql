select
    order_id,
    sum(amount) filter (code = 'paid') as paid,
    sum(amount) filter (code = 'pending') as pending,
    sum(amount) filter (code = 'refunded') as refunded,
    sum(if(code in ('paid', 'pending', 'refunded'), amount, 0)) as billed,
    total_amount - sum(if(code in ('paid', 'refunded'), amount, 0)) as open_amount,
    paid::double / nullif(total_amount, 0)::double as paid_share
from src_orders
left join (select order_id, amount, lower(trim(payment_status, ' ')) as code from src_payments) using (order_id)
group by order_id, total_amount
