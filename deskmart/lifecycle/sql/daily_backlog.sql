-- uses: clean_tickets
with taken as (
    select priority, created_at::date as began, resolved_at::date as ended
    from clean_tickets where created_at is not null and not coalesce(resolved_at < created_at, false)
),
days as (select unnest(generate_series(min(began), max(began), interval 1 day))::date as backlog_date from taken)
select
    backlog_date, priority, count(*) filter (began = backlog_date) as opened,
    count(*) filter (ended = backlog_date) as resolved,
    count(*) filter (began <= backlog_date and (ended is null or ended > backlog_date)) as backlog
from days, taken group by all
