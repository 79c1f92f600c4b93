-- uses: entity_names, source_keys, landed_keys
select *, min_rows * 5 // 4 as max_rows, row_count between min_rows and max_rows as ok
from (
    select
        entity as table_name,
        (select count(*) from landed_keys l where l.table_name = entity) as row_count,
        (select count(*) from source_keys s where s.table_name = entity) as min_rows
    from entity_names
)
