-- uses: load_product_feed
select distinct on (product_id) * exclude (payload_id), case
    when payload_id is null then 'kept'
    when product_id in (select product_id from src_products) then 'updated'
    else 'inserted'
end as action
from (from load_product_feed union all by name from src_products)
order by product_id, updated_at desc, payload_id desc nulls last
