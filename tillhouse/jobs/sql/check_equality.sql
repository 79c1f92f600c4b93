with a as (
    select order_item_id, order_id, product_id, quantity::bigint as quantity, unit_price::decimal(38, 2) as unit_price
    from src_order_items
), b as (
    select order_item_id, order_id, product_id, quantity, round(unit_price, 2) from raw_order_items
)
select 'a_minus_b' as which_diff, * from (from a except from b)
union all
select 'b_minus_a', * from (from b except from a)
