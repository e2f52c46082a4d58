-- uses: resolve_countries, build_ticket_fact, build_ticket_analysis
with figures(assertion, observed, expected) as (
    select 'country_coverage', count(*) filter (place_id is null)::double, 0::double from resolve_countries
    union all
    select 'requester_coverage', floor(1000 * count(investor_id) / nullif(count(*), 0) + 0.5) / 10, 90
    from build_ticket_fact
    union all
    select 'fact_grain', (select count(*) from build_ticket_fact), count(*) from tickets
    union all
    select 'analysis_grain', (select count(*) from build_ticket_analysis), count(investor_id) from build_ticket_fact
    union all
    select 'time_order', count(*) filter (resolved_at < created_at), 0 from tickets
)
select *, coalesce(if(assertion = 'requester_coverage', observed >= expected, observed = expected), false) as passed
from figures
