-- uses: landed_keys
select
    table_name, date_trunc('month', timezone('UTC', _extracted_at))::date as landing_month, count(*) as versions,
    count(*) filter (delay > 48) as late_versions, avg(delay) as mean_hours, max(delay) as max_hours
from (
    select distinct on (table_name, id, updated_at)
        table_name, _extracted_at, (epoch_us(_extracted_at) - epoch_us(updated_at)) / 3.6e9 as delay
    from landed_keys
    where id is not null and updated_at is not null
    order by _extracted_at
)
group by 1, 2
