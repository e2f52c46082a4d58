-- uses: partner_tickets
select
    partner_id, investor_id,
    rank() over (partition by partner_id order by count(*) desc, investor_id)::int as requester_rank,
    count(*) as tickets, count(*) / sum(count(*)) over (partition by partner_id) as share_of_partner
from partner_tickets group by partner_id, investor_id qualify requester_rank <= 10
