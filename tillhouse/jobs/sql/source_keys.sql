select 'customers' as table_name, customer_id as id, updated_at from src_customers
union all select 'products', product_id, updated_at from src_products
union all select 'orders', order_id, updated_at from src_orders
union all select 'order_items', order_item_id, null from src_order_items
union all select 'payments', payment_id, updated_at from src_payments
