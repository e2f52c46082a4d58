-- uses: resolve_requesters, enrich_investors, match_partner_labels
with taken as (
    select
        i.partner_id as chain_partner_id, l.partner_id as label_partner_id, investor_id,
        lower(partner_label) as label, count(*) over (partition by i.partner_id) as of_chain,
        count(*) over (partition by i.partner_id, lower(partner_label)) as of_label
    from resolve_requesters
    join enrich_investors i on investor_id = resolved_investor_id
    join match_partner_labels l using (ticket_id)
    where i.partner_id is not null and l.partner_id is not null
)
select
    chain_partner_id, label_partner_id, count(*) as tickets, count(distinct investor_id) as investors,
    count(*) / max(of_chain) as share, first(label order by of_label desc, label) as top_label
from taken where chain_partner_id <> label_partner_id group by all
