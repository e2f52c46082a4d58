-- uses: earliest_ticket_updates
-- rerun: live_requesters = resolve_requesters with earliest_ticket_updates as tickets
select
    updated_at::date as feed_date, count(*) as tickets, count(resolved_investor_id) as matched_tickets,
    floor(1000 * matched_tickets / count(*) + 0.5) / 10 as matched_pct, matched_pct < 90 as alert
from live_requesters join earliest_ticket_updates using (ticket_id) group by 1
