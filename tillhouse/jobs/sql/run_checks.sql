select name, failures, failures > warn_above as should_warn, failures > error_above as should_error
from (
    select 'recent_customer_filled' as name, count(*) as failures, 0 as warn_above, 0 as error_above
    from raw_orders where order_date >= date '2024-01-01' and customer_id is null
    union all
    select 'order_id_unique', count(order_id), 100, 100000
    from (from raw_orders qualify count(*) over (partition by order_id) > 1)
    union all
    select 'status_accepted', count(distinct upper(trim(status, ' '))), 0, 10
    from raw_orders where upper(trim(status, ' ')) not in ('COMPLETED', 'PENDING', 'CANCELLED', 'RETURNED')
    union all
    select 'quantity_positive', count(*), 0, 50 from raw_order_items where quantity <= 0
    union all
    select 'lines_per_order_equal', coalesce(sum(abs(a - b)), 0)::bigint, 0, 0
    from (select order_id, count(*) as a from src_order_items group by 1)
    join (select order_id, count(*) as b from raw_order_items group by 1) using (order_id)
)
