select unnest(['customers', 'products', 'orders', 'order_items', 'payments']) as entity
