select name, failures, failures > 0 as should_warn, failures > error_above as should_error
from (
    select 'paid_before_ordered' as name, count(*) as failures, 0 as error_above
    from src_payments join src_orders using (order_id) where payment_date < order_date
    union all
    select 'ordered_before_signup', count(*), 0
    from src_orders join src_customers using (customer_id) where order_date < signup_date
    union all
    select 'completed_without_lines', count(*), 100
    from src_orders anti join src_order_items using (order_id) where lower(trim(status, ' ')) = 'completed'
)
