-- uses: build_ticket_fact
select
    partner_type, count(*) as tickets, count(distinct partner_id) as partners,
    count(distinct investor_id) as investors,
    count(*) filter (priority in ('high', 'urgent')) / count(*) as high_priority_share,
    count(*) filter (resolution_method = 'rm_email') / count(*) as manager_share,
    avg(resolution_hours) as mean_hours, stddev_samp(resolution_hours) as stddev_hours
from build_ticket_fact where investor_id is not null group by partner_type
