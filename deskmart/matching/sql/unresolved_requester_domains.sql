-- uses: build_ticket_fact
select
    if(contains(requester_email, '@'), string_split(requester_email, '@')[-1], null) as domain,
    count(*) as tickets, count(*) filter (investor_id is null) as unresolved_tickets,
    count(distinct requester_email) filter (investor_id is null) as unresolved_addresses,
    min(created_at) filter (investor_id is null) as first_seen,
    max(created_at) filter (investor_id is null) as last_seen
from build_ticket_fact group by 1 having unresolved_tickets > 0
