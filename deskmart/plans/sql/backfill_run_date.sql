-- uses: daily_analysis_load, backfilled_fact
-- rerun: analysis_of_backfill = build_ticket_analysis with backfilled_fact as build_ticket_fact
with batch as (from analysis_of_backfill where created_at::date = '2025-03-01'),
wide as (from batch union all (from daily_analysis_load anti join batch using (ticket_id)))
select
    fact.ticket_id, created_date_key, fact.investor_id, fact.status, fact.priority, fact.resolved_at,
    wide.ticket_id is not null as in_analysis, wide.investor_id as analysis_investor_id,
    wide.priority as analysis_priority, investor_lifetime_ticket_count, ticket_rank_for_investor
from backfilled_fact fact left join wide on wide.ticket_id = fact.ticket_id
