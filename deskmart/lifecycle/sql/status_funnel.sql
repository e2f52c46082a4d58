-- uses: status_transitions
with paths as (
    select
        date_trunc('week', min(changed_at))::date as week_start,
        string_agg(coalesce(list_position(['open', 'pending', 'resolved', 'closed'], to_status), 0), '' order by step)
            as path
    from status_transitions group by ticket_id
),
stages(stage, status, pattern) as (
    values (1, 'open', '%1%'), (2, 'pending', '%1%2%'), (3, 'resolved', '%1%2%3%'), (4, 'closed', '%1%2%3%4%')
)
select
    week_start, stage, status, count(*) filter (path like pattern) as tickets,
    count(*) filter (path like pattern) / count(*) as share
from paths, stages group by all
