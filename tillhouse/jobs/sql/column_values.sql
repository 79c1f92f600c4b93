select
    row_number() over (order by count(*) desc, product_id nulls last)::int as "position",
    product_id as "value", count(*) as n_records
from raw_order_items
where quantity > 0
group by product_id
qualify "position" <= 100
