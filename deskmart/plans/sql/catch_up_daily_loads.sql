-- uses: last_loaded_tickets
-- rerun: caught_up_fact = build_ticket_fact with last_loaded_tickets as tickets
select
    ticket_id, created_date_key, investor_id, partner_id, resolution_method, f.status, f.priority, f.resolved_at,
    run_date as loaded_on
from caught_up_fact f join last_loaded_tickets using (ticket_id)
