with sizes as (select count(*) as size from src_order_items group by order_id)
select generated_number, count(size) as order_count
from (select unnest(generate_series(1, max(size))) as generated_number from sizes)
left join sizes on size = generated_number
group by 1
