-- uses: build_ticket_analysis, daily_fact_load
-- rerun: analysis_of_daily_fact = build_ticket_analysis with daily_fact_load as build_ticket_fact
with batch as (from analysis_of_daily_fact where created_at::date = '2025-06-15')
from batch union all (from build_ticket_analysis anti join batch using (ticket_id))
