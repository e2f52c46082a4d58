-- uses: co_investor_links, clean_investors
with recursive links as (
    select ['investor', src] as src, ['investor', dst] as dst from co_investor_links
    union all
    select
        unnest([['investor', investor_id], ['manager', rm_id]]),
        unnest([['manager', rm_id], ['investor', investor_id]])
    from clean_investors join relationship_managers on rm_id = relationship_manager_id
),
nodes as (select src as node, count(*) as degree, count(*) over () as n from links group by src),
iterations(done, node, degree, n, score) as (
    select 0, node, degree, n, 1 / n from nodes
    union all
    select done + 1, dst, count(*), n, 0.15 / n + 0.85 * sum(score / degree)
    from iterations join links on src = node where done < 20 group by done, dst, n
)
select node[1] as node_type, node[2] as node_id, degree, score from iterations where done = 20
