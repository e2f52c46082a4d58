-- uses: build_ticket_fact, status_periods
with periods as (
    select p.*, partner_id, topic_category from status_periods p join build_ticket_fact using (ticket_id)
)
select
    close_id, count(*) filter (status = 'open') as open_tickets,
    count(*) filter (status = 'pending') as pending_tickets,
    count(*) filter (status in ('open', 'pending') and topic_category in ('compliance', 'close_critical'))
        as blocking_tickets
from fund_closes c
left join periods p
    on p.partner_id = c.partner_id and valid_from <= scheduled_close_date
    and coalesce(valid_to, 'infinity') > scheduled_close_date
where c.partner_id is not null and scheduled_close_date is not null
group by close_id
