select
    case
        when contains(rest, '/') then split_part(rest[instr(rest, '/') + 1:], '?', 1)
        when contains(rest, '?') then ''
        else rest
    end as path,
    count(*) as n_records
from (select listing_url.replace('http://', '').replace('https://', '') as rest from product_feed)
group by 1
