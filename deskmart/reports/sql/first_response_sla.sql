-- uses: ticket_first_response
select
    investor_region, count(*) as tickets, count(*) - count(responded_at) as unanswered,
    count(*) filter (is_breach) as breaches, breaches / count(*) as breach_rate, avg(wait_hours) as mean_wait_hours
from ticket_first_response where wait_hours is not null group by investor_region
