select
    product_id, count_a, count_b, abs(count_b - count_a) as diff_count,
    abs(coalesce(count_b, 0) - coalesce(count_a, 0)) as strict_diff_count
from (select product_id, count(*) as count_a from src_order_items group by 1)
full join (select product_id, count(*) as count_b from raw_order_items group by 1) using (product_id)
