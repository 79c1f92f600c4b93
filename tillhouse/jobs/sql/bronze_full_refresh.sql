-- uses: entity_names, source_keys, landed_keys
select
    entity as table_name,
    coalesce(sum(landed), 0)::bigint as rows_before,
    count(in_source) as rows_after,
    count(in_source) as raw_ids,
    count(in_source) filter (landed is null) as keys_added,
    count(id) filter (in_source is null) as keys_removed,
    coalesce(max(generation), 0) + 1 as generation_id
from (select table_name, id, count(*) as landed, max(_generation_id) as generation from landed_keys group by all)
full join (select table_name, id, true as in_source from source_keys) using (table_name, id)
right join entity_names on entity = table_name
group by entity
