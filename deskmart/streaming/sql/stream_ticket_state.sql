-- uses: status_transitions
select
    ticket_id, arg_max(to_status, step) as current_status, arg_max(changed_at, step) as status_since,
    count(*) as transitions, count(*) filter (is_reopen) as reopens,
    min(changed_at) filter (to_status = 'resolved') as first_resolved_at
from status_transitions group by ticket_id
