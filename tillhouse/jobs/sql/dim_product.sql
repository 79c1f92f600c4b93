-- uses: stg_products
select md5(product_id::text) as product_key, * exclude (in_stock, updated_at) from stg_products
