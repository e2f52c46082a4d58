-- uses: build_ticket_analysis
with counted as (
    select
        place_id, investor_country, count(*) as tickets, count(*) filter (primary_topic = 'kyc') as kyc_tickets,
        count(distinct investor_id) filter (primary_topic = 'kyc') as kyc_investors
    from build_ticket_analysis where place_id is not null group by all
)
select
    *, kyc_tickets / tickets as kyc_share,
    kyc_tickets / tickets / nullif(sum(kyc_tickets) over () / sum(tickets) over (), 0) as lift
from counted
