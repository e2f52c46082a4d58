-- uses: resolve_requesters, clean_investors
with counted as (
    select
        rm_id, partner_id, count(distinct investor_id) as investors, count(ticket_id) as tickets,
        count(*) filter (resolution_method = 'rm_email') as raised_tickets
    from relationship_managers
    left join clean_investors on relationship_manager_id = rm_id
    left join resolve_requesters on resolved_investor_id = investor_id
    group by all
)
select
    *,
    if(partner_id is null, null, investors / nullif(avg(investors) over firm, 0)) as investor_load,
    if(partner_id is null, null, tickets / nullif(avg(tickets) over firm, 0)) as ticket_load
from counted window firm as (partition by partner_id)
