-- uses: daily_analysis_load, current_ticket_fact
-- rerun: refreshed_analysis = build_ticket_analysis with current_ticket_fact as build_ticket_fact
select
    coalesce(was.ticket_id, fresh.ticket_id) as ticket_id,
    case when was.ticket_id is null then 'added' when fresh.ticket_id is null then 'removed' else 'changed' end
        as change_type,
    was.investor_lifetime_ticket_count as old_ticket_count, fresh.investor_lifetime_ticket_count as new_ticket_count,
    was.ticket_rank_for_investor as old_rank, fresh.ticket_rank_for_investor as new_rank
from daily_analysis_load was full join refreshed_analysis fresh on was.ticket_id = fresh.ticket_id
where was is distinct from fresh
