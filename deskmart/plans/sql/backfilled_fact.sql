-- The stored fact after the daily load and a backfill of 1 March.
-- uses: daily_fact_load, current_ticket_fact
with batch as (from current_ticket_fact where created_date_key = '2025-03-01')
from batch union all (from daily_fact_load anti join batch using (ticket_id))
