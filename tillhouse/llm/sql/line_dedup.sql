with lines as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as position
    from (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents)
),
keyed as (
    select *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) as line_key
    from lines
),
boilerplate as (
    select line_key, max(doc_id) as keeper
    from keyed
    where length(line_key) >= 40
    group by line_key
    having count(distinct doc_id) >= 5
),
judged as (
    select *, coalesce(doc_id = keeper, true) as stays from keyed left join boilerplate using (line_key)
)
select
    doc_id,
    count(*) as n_lines,
    count(*) filter (where not stays) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by position) filter (where stays), '')) as kept_sha256
from judged
group by doc_id
