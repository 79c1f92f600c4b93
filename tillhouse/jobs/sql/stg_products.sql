select distinct on (product_id)
    product_id,
    trim(product_name, ' ') as product_name,
    array_to_string([upper(word[1]) || lower(word[2:]) for word in split(trim(category, ' '), ' ')], ' ')
        as category,
    trim(brand, ' ') as brand,
    round(price, 2)::decimal(10, 2) as price,
    in_stock,
    updated_at
from raw_products
where product_id is not null
order by product_id, updated_at desc nulls last, _extracted_at desc, _raw_id desc
