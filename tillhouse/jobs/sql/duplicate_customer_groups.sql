with recursive contacts as (
    select customer_id, 'email' as kind, nullif(lower(trim(email, ' ')), '') as contact from src_customers
    union all
    select customer_id, 'phone', nullif(nullif(trim(phone, ' '), ''), '+999 000 0000000') from src_customers
), reached (customer_id, origin) as (
    select customer_id, customer_id from src_customers
    union
    select theirs.customer_id, origin
    from reached join contacts ours using (customer_id) join contacts theirs using (kind, contact)
    where origin < theirs.customer_id
)
select *, count(*) over (partition by group_id) as group_size
from (select customer_id, min(origin) as group_id from reached group by 1)
