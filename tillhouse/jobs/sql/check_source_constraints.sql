-- uses: entity_names, landed_keys
with nulls as (
    select 'customers' as table_name, count(*) - count(columns(* exclude (phone, city, country))) as "\0"
    from raw_customers
    union all by name
    select 'products' as table_name, count(*) - count(columns(* exclude (category, brand))) as "\0"
    from raw_products
    union all by name
    select 'orders' as table_name, count(*) - count(columns(*)) as "\0" from raw_orders
    union all by name
    select 'order_items' as table_name, count(*) - count(columns(*)) as "\0" from raw_order_items
    union all by name
    select 'payments' as table_name, count(*) - count(columns(* exclude (payment_date))) as "\0" from raw_payments
)
select table_name, column_name, 'not_null' as constraint_type, violations
from nulls unpivot (violations for column_name in (columns(* exclude (table_name))))
where not starts_with(column_name, '_')
union all
select entity, entity[:-2] || '_id', 'unique', count(id)
from entity_names
left join (select table_name, id from landed_keys group by all having count(*) > 1) on entity = table_name
group by entity
union all
select 'customers', 'email', 'unique', count(email)
from (select email from raw_customers group by 1 having count(*) > 1)
union all
select 'orders', 'customer_id', 'foreign_key', count(customer_id)
from raw_orders anti join raw_customers using (customer_id)
union all
select 'order_items', 'order_id', 'foreign_key', count(order_id)
from raw_order_items anti join raw_orders using (order_id)
union all
select 'order_items', 'product_id', 'foreign_key', count(product_id)
from raw_order_items anti join raw_products using (product_id)
union all
select 'payments', 'order_id', 'foreign_key', count(order_id)
from raw_payments anti join raw_orders using (order_id)
union all
select 'products', 'price', 'value_range', count(*) from raw_products where price < 0
union all
select 'order_items', 'quantity', 'value_range', count(*) from raw_order_items where quantity <= 0
