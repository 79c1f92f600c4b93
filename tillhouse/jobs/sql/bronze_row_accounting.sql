-- uses: entity_names, landed_keys
select
    entity as table_name,
    count(_raw_id) as landed_rows,
    count(_raw_id) - count(id) as null_key_rows,
    count(id) - count(distinct _raw_id) filter (id is not null) as replayed_rows,
    count(distinct _raw_id) filter (id is not null) - count(distinct id) as superseded_rows,
    count(distinct id) as current_rows
from entity_names left join landed_keys on entity = table_name
group by entity
