-- uses: resolve_requesters, enrich_investors, enrich_fund_closes, resolve_countries
-- uses: build_ticket_fact, build_ticket_analysis
with keyed(model, column_name, ids) as (
    select 'resolve_requesters', 'ticket_id', list(ticket_id::text) from resolve_requesters
    union all select 'enrich_investors', 'investor_id', list(investor_id) from enrich_investors
    union all select 'enrich_fund_closes', 'close_id', list(close_id) from enrich_fund_closes
    union all select 'resolve_countries', 'source_country_name', list(source_country_name) from resolve_countries
    union all select 'build_ticket_fact', 'ticket_id', list(ticket_id::text) from build_ticket_fact
    union all select 'build_ticket_analysis', 'ticket_id', list(ticket_id::text) from build_ticket_analysis
),
uses as (select model, id, count(*) as times from (select model, unnest(ids) as id from keyed) group by all),
results(model, column_name, rule, failures) as (
    select model, column_name, 'unique', count(id) filter (times > 1)
    from keyed left join uses using (model) group by all
    union all
    select model, column_name, 'not_null', coalesce(sum(times) filter (id is null), 0)
    from keyed left join uses using (model) group by all
    union all
    select 'resolve_requesters', 'requester_type', 'accepted_values', count(*)
    from resolve_requesters where requester_type not in ('investor', 'unresolved')
    union all
    select 'resolve_countries', 'match_method', 'accepted_values', count(*)
    from resolve_countries where match_method not in ('common_name', 'official_name', 'fallback', 'unresolved')
    union all
    select
        'build_ticket_fact',
        unnest(['requester_type', 'resolution_method', 'topic_category', 'priority',
            'has_relationship_manager', 'created_at', 'resolution_hours']),
        unnest(['accepted_values', 'accepted_values', 'accepted_values', 'accepted_values',
            'not_null', 'not_null', 'between']),
        unnest([
            count(*) filter (requester_type not in ('investor', 'unresolved')),
            count(*) filter (resolution_method not in ('email', 'rm_email', 'name', 'unresolved')),
            count(*) filter (topic_category not in ('compliance', 'close_critical', 'pre_investment', 'platform')),
            count(*) filter (priority not in ('low', 'medium', 'high', 'urgent')),
            count(*) filter (has_relationship_manager is null),
            count(*) filter (created_at is null),
            count(*) filter (resolution_hours not between 0 and 8760)
        ])
    from build_ticket_fact
    union all
    select
        'build_ticket_analysis',
        unnest(['investor_timezone_offset_hours', 'ticket_created_local_hour', 'investor_lifetime_ticket_count']),
        'between',
        unnest([
            count(*) filter (investor_timezone_offset_hours not between -12 and 14),
            count(*) filter (ticket_created_local_hour not between 0 and 23),
            count(*) filter (investor_lifetime_ticket_count < 0)
        ])
    from build_ticket_analysis
)
select
    model, results.column_name, rule,
    if(results.column_name = 'investor_lifetime_ticket_count', 'warn', 'error') as severity,
    coalesce(len(ids), 0) as checked_rows, failures::bigint as failures, failures = 0 as passed
from results join keyed using (model)
