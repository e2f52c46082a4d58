-- uses: resolve_requesters, clean_investors, resolve_countries, clean_countries
select
    ticket_id, country as investor_country_raw, place_id, cca2 as country_code,
    common_name as investor_country, region as investor_region, subregion as investor_subregion,
    primary_timezone as investor_timezone, timezone_offset_hours as investor_timezone_offset_hours,
    hour(tickets.created_at + to_hours(round(timezone_offset_hours)::int))::int as ticket_created_local_hour
from tickets
join resolve_requesters using (ticket_id)
join clean_investors on investor_id = resolved_investor_id
left join resolve_countries on source_country_name = country
left join clean_countries on cca3 = place_id
