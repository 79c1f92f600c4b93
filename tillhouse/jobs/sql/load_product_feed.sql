-- uses: feed_documents
select * from (
    select
        payload_id,
        if(json_type(doc, '$.id') in ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'id' as bigint), null) as product_id,
        if(json_type(doc, '$.title') = 'VARCHAR', doc ->> 'title', null) as product_name,
        if(json_type(doc, '$.category') = 'VARCHAR', doc ->> 'category', null) as category,
        if(json_type(doc, '$.brand') = 'VARCHAR', doc ->> 'brand', null) as brand,
        if(json_type(doc, '$.price') != 'VARCHAR', try_cast(doc ->> 'price' as decimal(10, 2)), null) as price,
        (doc -> '$.stock.available')::text is distinct from 'false' as in_stock,
        fetched_at as updated_at
    from feed_documents
)
where product_id is not null and product_name is not null and price >= 0
