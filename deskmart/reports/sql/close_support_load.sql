-- uses: partner_tickets
select
    close_id, count(ticket_id) as tickets,
    count(*) filter (scheduled_close_date - created_date_key between 1 and 7) as week_before_tickets,
    count(distinct investor_id) as investors,
    if(total_committed_aum > 0, count(ticket_id) * 1e6 / total_committed_aum, null) as tickets_per_million
from fund_closes c
left join partner_tickets t
    on t.partner_id = c.partner_id and scheduled_close_date - created_date_key between -30 and 30
group by close_id, total_committed_aum
