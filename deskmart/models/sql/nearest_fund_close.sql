-- uses: build_ticket_fact, clean_fund_closes
select distinct on (ticket_id)
    ticket_id, partner_id, close_id, fund_name, scheduled_close_date,
    date_diff('day', created_date_key, scheduled_close_date)::int as days_to_close,
    total_committed_aum, close_status, close_number
from build_ticket_fact join clean_fund_closes using (partner_id)
where days_to_close between -30 and 30
order by ticket_id, abs(days_to_close), scheduled_close_date, close_id
