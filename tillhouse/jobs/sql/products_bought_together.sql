with members as (
    select order_id, product_id, count(*) over (partition by product_id) as baskets
    from (select distinct order_id, product_id from src_order_items)
)
select
    a.product_id as product_a, b.product_id as product_b, count(*) as pair_orders,
    a.baskets as orders_a, b.baskets as orders_b,
    count(*) * (select count(distinct order_id) from members) / (a.baskets * b.baskets) as lift
from members a join members b on a.order_id = b.order_id and a.product_id < b.product_id
group by a.product_id, b.product_id, a.baskets, b.baskets
having count(*) >= 3
