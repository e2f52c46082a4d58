-- uses: build_ticket_fact, co_investor_links
with recursive patterns as (
    select investor_id, entity_id, primary_topic, count(*)::hugeint as n
    from build_ticket_fact where investor_id is not null group by all
),
members as (select investor_id, entity_id, sum(n * n) as norm from patterns group by all having sum(n) >= 2),
connected as (
    from co_investor_links
    union
    select a.investor_id, b.investor_id from members a join members b using (entity_id)
    union
    select investor_id, investor_id from members
),
voters as (
    select src, dst
    from connected
    join members a on a.investor_id = src
    join members b on b.investor_id = dst
    join patterns x on x.investor_id = src
    join patterns y on y.investor_id = dst and y.primary_topic = x.primary_topic
    group by src, dst, a.norm, b.norm having 4 * sum(x.n * y.n) * sum(x.n * y.n) >= a.norm * b.norm
),
iterations(done, investor_id, label) as (
    select 0, investor_id, investor_id from members
    union all
    select done + 1, src, first(label order by votes desc, label)
    from (select done, src, label, count(*) as votes from iterations join voters on dst = investor_id group by all)
    where done < 10 group by done, src
)
select
    investor_id, (select count(*) - 1 from voters where src = investor_id) as neighbours,
    label as community_id, count(*) over (partition by label) as community_size
from iterations where done = 10
