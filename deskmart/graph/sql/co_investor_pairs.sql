with parts as (
    select investor_id, close_id, count(*) over (partition by investor_id) as closes
    from commitments where investor_id is not null and close_id is not null group by investor_id, close_id
)
select
    a.investor_id as investor_a, b.investor_id as investor_b, count(*) as shared_closes,
    count(*) / (a.closes + b.closes - count(*)) as jaccard
from parts a join parts b on a.close_id = b.close_id and a.investor_id < b.investor_id
group by a.investor_id, b.investor_id, a.closes, b.closes having count(*) > 1
