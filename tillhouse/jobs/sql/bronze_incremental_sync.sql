-- uses: entity_names, source_keys, landed_keys
with cursors as (
    select
        entity, count(table_name) as rows_before, count(distinct id) as keys_before,
        max(id) as last_id, max(updated_at) as last_change
    from entity_names left join landed_keys on entity = table_name
    group by entity
), extracted as (
    select entity, exists (from landed_keys l where l.table_name = s.table_name and l.id = s.id) as known
    from source_keys s join cursors on entity = table_name
    where coalesce(if(entity = 'order_items', id > last_id, updated_at >= last_change), true)
)
select
    entity as table_name, rows_before, count(known) as rows_extracted,
    count(*) filter (not known) as keys_inserted, count(*) filter (known) as keys_updated,
    keys_before + count(*) filter (not known) as rows_after
from cursors left join extracted using (entity)
group by entity, rows_before, keys_before
