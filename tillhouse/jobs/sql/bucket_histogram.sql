select
    if(unit_price is null, null, len([edge for edge in range(5, 501, 15) if edge <= unit_price]))::int as bucket,
    count(*) as n_records
from raw_order_items
group by 1
