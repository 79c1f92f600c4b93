select
    parameter_name, nullif(split(split(listing_url, parameter_name || '=')[2], '&')[1], '') as "value",
    count(*) as n_records
from (select listing_url, unnest(['utm_source', 'ref']) as parameter_name from product_feed)
group by all
