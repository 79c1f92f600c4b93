-- uses: newest_orders
select
    order_id,
    case
        when s.order_id is null then 'deleted'
        when l.order_id is null then 'missing'
        when s.updated_at is distinct from l.updated_at then 'stale'
        when s.customer_id is distinct from l.customer_id or s.order_date is distinct from l.order_date
            or s.status is distinct from l.status or s.total_amount is distinct from l.total_amount then 'altered'
    end as problem,
    s.updated_at as source_updated_at,
    l.updated_at as landed_updated_at
from src_orders s full join newest_orders l using (order_id)
where problem is not null and (s.order_id is null or s.updated_at < (select max(updated_at) from raw_orders))
