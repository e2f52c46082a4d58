-- uses: local_tickets
with days as (
    select
        ticket_id, created_at + shift as began, resolved_at + shift as ended,
        unnest(generate_series((created_at + shift)::date, (resolved_at + shift)::date, interval 1 day)) as day
    from local_tickets where resolution_hours >= 0
)
select
    ticket_id, began as local_created_at, ended as local_resolved_at,
    sum(if(isodow(day) > 5, 0, greatest(0, date_diff(
        'microsecond', greatest(began, day + interval 9 hours), least(ended, day + interval 18 hours)
    )))) / 3.6e9 as business_hours,
    isodow(began) <= 5 and hour(began) between 9 and 17 as created_in_business_hours
from days group by ticket_id, began, ended
