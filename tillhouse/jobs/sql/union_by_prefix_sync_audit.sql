-- uses: landed_keys
select
    'raw_' || table_name as table_name, timezone('UTC', _extracted_at)::date as landing_day,
    count(*) as landed_rows, count(*) - count(distinct _raw_id) as replayed_rows,
    count(*) filter (json_array_length(changes) > 0) as changed_rows,
    count(*) filter (json_type(changes) is distinct from 'ARRAY') as unreadable_rows
from (select *, try_cast(_meta as json) -> 'changes' as changes from landed_keys)
group by 1, 2
