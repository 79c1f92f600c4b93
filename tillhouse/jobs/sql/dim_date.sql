-- uses: stg_orders
select
    strftime(d, '%Y%m%d')::int as date_key, d::date as "date", day(d)::int as "day", month(d)::int as "month",
    quarter(d)::int as "quarter", year(d)::int as "year"
from (select unnest(generate_series(min(order_date), max(order_date), interval 1 day)) as d from stg_orders)
