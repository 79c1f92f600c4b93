select
    date_trunc('month', timezone('UTC', _extracted_at))::date as landing_month, count(*) as row_count,
    count(distinct _raw_id) as raw_ids, count(distinct order_item_id) as line_ids,
    coalesce(sum(unit_price), 0) as price_sum
from raw_order_items
group by 1
