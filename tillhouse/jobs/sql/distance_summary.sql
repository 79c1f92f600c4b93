-- uses: feed_documents
with routes as (
    select doc ->> '$.depot.name' as depot_name, [
        radians(try_cast(n as double))
        for n in json_extract(doc, ['$.origin.lat', '$.origin.lon', '$.depot.lat', '$.depot.lon'])
        if json_type(n) in ('BIGINT', 'UBIGINT', 'DOUBLE')
    ] as p
    from feed_documents
), chords as (
    select depot_name, list_distance(
        [cos(p[1]) * cos(p[2]), cos(p[1]) * sin(p[2]), sin(p[1])],
        [cos(p[3]) * cos(p[4]), cos(p[3]) * sin(p[4]), sin(p[3])]
    ) as chord
    from routes
    where len(p) = 4
)
select
    depot_name, count(*) as n_records, min(miles) as min_mi, avg(miles) as mean_mi, max(miles) as max_mi,
    avg(miles * 1.60934) as mean_km
from (select depot_name, 3961 * 2 * asin(least(chord / 2, 1)) as miles from chords)
group by 1
