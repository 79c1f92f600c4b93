select
    product_id,
    unnest(['product_name', 'category', 'brand', 'price', 'in_stock']) as field_name,
    unnest([product_name, category, brand, price::text, in_stock::text]) as "value"
from src_products
