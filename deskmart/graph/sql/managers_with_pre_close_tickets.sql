-- uses: resolve_requesters, clean_investors
select
    rm_id, close_id, count(distinct ticket_id) as tickets, count(distinct investor_id) as investors,
    max(t.created_at) as last_ticket_at
from tickets t
join resolve_requesters using (ticket_id)
join clean_investors on investor_id = resolved_investor_id
join relationship_managers on rm_id = relationship_manager_id
join commitments using (investor_id)
join fund_closes using (close_id)
where scheduled_close_date - t.created_at::date between 1 and 7
group by all
