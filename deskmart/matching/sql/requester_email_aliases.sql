-- uses: build_ticket_fact
with favourite as (
    select distinct on (requester_email) requester_email, investor_id
    from build_ticket_fact where resolution_method = 'name' and contains(requester_email, '@')
    group by requester_email, investor_id order by requester_email, count(*) desc, investor_id
)
select
    requester_email, a.investor_id,
    count(*) filter (t.investor_id = a.investor_id) as supporting_tickets,
    count(*) filter (t.investor_id <> a.investor_id) as conflicting_tickets,
    count(*) filter (t.investor_id is null) as unresolved_tickets,
    supporting_tickets >= 2 and conflicting_tickets = 0 as is_alias
from favourite a join build_ticket_fact t using (requester_email) group by requester_email, a.investor_id
