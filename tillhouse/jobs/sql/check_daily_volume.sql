with landed as (
    select timezone('UTC', _extracted_at)::date as d from raw_order_items
), days as (
    select landing_day, count(d) as row_count
    from (select unnest(generate_series(min(d), max(d), interval 1 day))::date as landing_day from landed)
    left join landed on d = landing_day
    group by 1
), baselines as (
    select *, if(count(*) over earlier = 28, avg(row_count) over earlier, null) as baseline
    from days
    window earlier as (order by landing_day rows between 28 preceding and 1 preceding)
)
select *, case
    when row_count = 0 then 'missing'
    when baseline is null then 'no_baseline'
    when row_count < baseline / 2 then 'low'
    when row_count > baseline * 2 then 'high'
    else 'ok'
end as verdict
from baselines
