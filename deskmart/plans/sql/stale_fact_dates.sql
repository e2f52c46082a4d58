-- uses: daily_fact_load, current_ticket_fact
with compared as (
    select
        s.created_date_key as created_date,
        f.ticket_id is null as missing,
        not missing and
            (s.requester_email, s.requester_name, s.subject, s.status, s.priority, s.created_at, s.resolved_at,
                s.tags, s.partner_label)
            is distinct from
            (f.requester_email, f.requester_name, f.subject, f.status, f.priority, f.created_at, f.resolved_at,
                f.tags, f.partner_label) as stale,
        stale and s.created_date_key is distinct from f.created_date_key as moved
    from current_ticket_fact s left join daily_fact_load f on f.ticket_id = s.ticket_id
)
select
    created_date, count(*) as source_rows, count(*) filter (missing) as missing_rows,
    count(*) filter (stale) as stale_rows, count(*) filter (moved) as moved_rows
from compared group by created_date having bool_or(missing or stale)
