select distinct on (order_id) *
from raw_orders
where order_id is not null
order by order_id, updated_at desc nulls last, _extracted_at desc, _raw_id desc
