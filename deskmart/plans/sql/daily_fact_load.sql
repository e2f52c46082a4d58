-- uses: build_ticket_fact, current_ticket_fact
with batch as (from current_ticket_fact where created_date_key = '2025-06-15')
from batch union all (from build_ticket_fact anti join batch using (ticket_id))
