select
    order_date, count_a, count_b,
    if(count_a >= count_b, greatest(count_a - count_b, 1), 0) as row_count_delta,
    if(count_b is null, count_a, row_count_delta) as strict_delta
from (select order_date, count(*) as count_a from src_orders group by 1)
full join (select order_date, count(*) as count_b from raw_orders group by 1) using (order_date)
