-- uses: co_investor_links, enrich_investors
with recursive capitals as (
    select investor_id, coalesce(sum(amount), 0)::bigint as capital from (select distinct * from commitments) group by 1
),
key_investors as (
    select first(investor_id order by capital desc, investor_id) as investor_id
    from enrich_investors join capitals using (investor_id)
    where partner_id is not null and capital > 0 group by partner_id
),
heard(investor_id, hops, key_investor_id) using key (investor_id) as (
    select investor_id, 0, investor_id from key_investors
    union all
    select dst, min(hops) + 1, min(key_investor_id)
    from heard join co_investor_links on src = investor_id
    where dst not in (select investor_id from recurring.heard) group by dst
)
select * from heard join capitals using (investor_id)
