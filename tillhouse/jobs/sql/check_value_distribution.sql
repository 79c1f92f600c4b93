with landed as (
    select
        date_trunc('month', timezone('UTC', _extracted_at))::date as landing_month,
        upper(trim(payment_method, ' ')) as value_field, 1 as weight
    from raw_payments
), usual (value_field, low, high) as (
    values ('CARD', 0.5, 0.6), ('PAYPAL', 0.15, 0.25), ('BANK_TRANSFER', 0.05, 0.12), ('CASH', 0.1, 0.15)
), counts as (
    select
        landing_month, value_field, sum(weight)::bigint as n_records,
        sum(sum(weight)) over (partition by landing_month)::bigint as total
    from (
        from landed
        union all
        select distinct landing_month, unnest((select list(value_field) from usual)), 0 from landed
    )
    group by landing_month, value_field
)
select landing_month, value_field, n_records, n_records / total as row_share
from counts left join usual using (value_field)
where value_field is not null and n_records not between coalesce(low, 0) * total and coalesce(high, 0) * total
