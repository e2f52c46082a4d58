-- uses: local_tickets, status_transitions
with responses as (
    select distinct on (ticket_id) ticket_id, changed_at as responded_at, changed_by as responded_by
    from status_transitions where to_status <> 'open' order by ticket_id, step
),
spans as (
    select
        ticket_id, created_at + shift as began,
        greatest(created_at, coalesce(responded_at, (select max(changed_at) from ticket_status_history))) + shift
            as ended
    from local_tickets left join responses using (ticket_id)
    where created_at is not null and ticket_id in (select ticket_id from status_transitions)
),
waits as (
    select
        ticket_id,
        sum(if(isodow(day) > 5, 0, greatest(0, date_diff(
            'microsecond', greatest(began, day + interval 9 hours), least(ended, day + interval 18 hours)
        )))) / 3.6e9 as wait_hours
    from (select *, unnest(generate_series(began::date, ended::date, interval 1 day)) as day from spans)
    group by all
)
select
    ticket_id, investor_id, partner_id, partner_name, investor_region, primary_topic, topic_category, priority,
    created_at, responded_at, responded_by, wait_hours, wait_hours > 4 as is_breach
from build_ticket_analysis left join responses using (ticket_id) left join waits using (ticket_id)
