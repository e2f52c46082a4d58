-- uses: build_ticket_analysis
select
    h::int as local_hour, count(ticket_id) as tickets,
    count(ticket_id) / nullif(sum(count(ticket_id)) over (), 0) as share,
    count(resolution_hours) as timed_tickets, avg(resolution_hours) as mean_hours,
    median(resolution_hours) as median_hours
from range(24) clock(h) left join build_ticket_analysis on ticket_created_local_hour = h
group by h
