-- uses: build_ticket_fact, enrich_investors, resolve_countries
with weeks as (
    select
        date_trunc('week', f.created_at)::date as week_start,
        count(*) as tickets,
        count(*) filter (resolution_method = 'email') as by_email,
        count(*) filter (resolution_method = 'rm_email') as by_rm_email,
        count(*) filter (resolution_method = 'name') as by_name,
        count(*) filter (resolution_method = 'unresolved') as unresolved,
        count(f.partner_id) - count(i.partner_id) as partner_by_label,
        count(*) - count(f.partner_id) as without_partner,
        count(*) filter (match_method = 'fallback') as country_by_fallback,
        count(*) filter (match_method = 'unresolved') as country_unresolved
    from build_ticket_fact f
    left join enrich_investors i using (investor_id)
    left join resolve_countries on source_country_name = f.country
    group by 1
)
select this.*, this.tickets - earlier.tickets as ticket_change
from weeks this left join weeks earlier on earlier.week_start = this.week_start - 7
