-- uses: co_investor_links
with recursive reach(investor_id, other) as (
    select src, src from co_investor_links
    union
    select dst, other from reach join co_investor_links on src = investor_id where other < dst
)
select
    investor_id, min(other) as cluster_id, count(*) over (partition by min(other)) as cluster_size,
    (select count(*) from co_investor_links where src = investor_id) as co_investors
from reach group by investor_id
