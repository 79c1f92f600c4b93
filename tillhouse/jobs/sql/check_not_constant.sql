select order_date, any_value(method) as payment_method, count(*) as n_records
from (select order_id, upper(trim(payment_method, ' ')) as method from src_payments)
join src_orders using (order_id)
group by 1 having count(distinct method) = 1
