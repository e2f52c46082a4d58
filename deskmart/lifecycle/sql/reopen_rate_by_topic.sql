-- uses: status_transitions, merge_ticket_updates
-- rerun: current_tickets = clean_tickets with merge_ticket_updates as tickets
with paths as (
    select
        ticket_id, count(*) as steps, bool_or(to_status in ('resolved', 'closed')) as solved,
        bool_or(is_reopen) as reopened
    from status_transitions group by 1
)
select
    primary_topic, count(*) as tickets, count(*) filter (solved) as solved_tickets,
    count(*) filter (reopened) as reopened_tickets, reopened_tickets / nullif(solved_tickets, 0) as reopen_rate,
    avg(steps) as mean_transitions, max(steps) as max_transitions
from paths left join current_tickets using (ticket_id) group by primary_topic
