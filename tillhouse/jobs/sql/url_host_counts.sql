select split_part(split_part(rest, '?', 1), '/', 1) as host, count(*) as n_records
from (
    select listing_url.replace('android-app://', '').replace('http://', '').replace('https://', '') as rest
    from product_feed
)
group by 1
