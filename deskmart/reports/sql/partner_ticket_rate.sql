-- uses: partner_tickets, clean_partners, enrich_investors
with counted as (
    select
        partner_id, partner_name,
        (select count(*) from enrich_investors i where i.partner_id = p.partner_id) as investors,
        (select count(*) from partner_tickets t where t.partner_id = p.partner_id) as tickets
    from clean_partners p
),
rated as (select *, tickets / nullif(investors, 0) as tickets_per_investor from counted)
select *, if(investors > 0, rank() over (order by tickets_per_investor desc nulls last), null) as demand_rank
from rated
