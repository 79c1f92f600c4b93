-- uses: newest_orders
select *, lead(lower_bound) over ranges as next_lower_bound
from (
    select order_id, customer_id, timezone('UTC', order_date::timestamp) as lower_bound, updated_at as upper_bound
    from newest_orders
)
window ranges as (partition by customer_id order by lower_bound nulls first, upper_bound nulls first, order_id)
qualify (lower_bound < upper_bound and (lead(order_id) over ranges is null or upper_bound <= next_lower_bound))
    is not true
