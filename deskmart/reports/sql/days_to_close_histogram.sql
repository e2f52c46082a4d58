-- uses: build_ticket_analysis
select
    d::int as days_to_close, count(ticket_id) as tickets,
    count(*) filter (priority in ('high', 'urgent')) as high_priority_tickets,
    count(ticket_id) / nullif(avg(count(ticket_id)) over (), 0) as relative_volume
from range(-30, 31) offsets(d) left join build_ticket_analysis a on a.days_to_close = d
group by d
