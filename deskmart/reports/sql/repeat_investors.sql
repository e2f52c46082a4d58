-- uses: build_ticket_fact
with spaced as (
    select
        *,
        count(*) over (partition by investor_id, primary_topic) as on_topic,
        date_diff('microsecond', lag(created_at) over (partition by investor_id order by created_at), created_at)
            / 3.6e9 as gap
    from build_ticket_fact where investor_id is not null
)
select
    investor_id, investor_name, count(*) as tickets,
    count(*) filter (resolution_method = 'rm_email') as manager_tickets,
    min(created_at) as first_ticket_at, max(created_at) as last_ticket_at, median(gap) as median_gap_hours,
    first(primary_topic order by on_topic desc, primary_topic) as top_topic
from spaced group by all having count(*) > 1
