select
    payment_date,
    count(*) filter (method = 'card') as n_card,
    count(*) filter (method = 'paypal') as n_paypal,
    count(*) filter (method = 'bank_transfer') as n_bank_transfer,
    count(*) filter (method = 'cash') as n_cash,
    sum(if(method = 'card', amount, 0)) as amount_card,
    sum(if(method = 'paypal', amount, 0)) as amount_paypal,
    sum(if(method = 'bank_transfer', amount, 0)) as amount_bank_transfer,
    sum(if(method = 'cash', amount, 0)) as amount_cash
from (select *, lower(trim(payment_method, ' ')) as method from src_payments)
group by 1
