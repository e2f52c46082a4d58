-- uses: build_ticket_fact
select
    partner_id, count(*) as tickets, count(resolution_hours) as timed_tickets, avg(resolution_hours) as mean_hours,
    quantile_cont(resolution_hours, 0.5) as median_hours, quantile_cont(resolution_hours, 0.9) as p90_hours
from build_ticket_fact where investor_id is not null group by partner_id
