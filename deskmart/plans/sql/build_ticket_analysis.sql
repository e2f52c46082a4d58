-- uses: build_ticket_fact, resolve_countries, clean_countries, nearest_fund_close
select
    ticket_id, requester_email, requester_name, subject, status, priority, tags, primary_topic, topic_category,
    partner_label, created_at, resolved_at, resolution_hours, investor_id, investor_name,
    country as investor_country_raw, entity_id, entity_name, entity_type, kyc_status, fact.partner_id,
    partner_name, partner_type, requester_type, resolution_method, has_relationship_manager,
    place_id, cca2 as country_code, common_name as investor_country, region as investor_region,
    subregion as investor_subregion, primary_timezone as investor_timezone,
    timezone_offset_hours as investor_timezone_offset_hours,
    hour(created_at + to_hours(round(timezone_offset_hours)::int))::int as ticket_created_local_hour,
    nearest.* exclude (ticket_id, partner_id, close_id),
    dayname(created_at) as created_day_of_week, month(created_at)::int as created_month,
    monthname(created_at) as created_month_name, quarter(created_at)::int as created_quarter,
    year(created_at)::int as created_year, isodow(created_at) > 5 as created_on_weekend,
    count(*) over own as investor_lifetime_ticket_count, count(*) over own > 1 as is_repeat_investor,
    rank() over (own order by created_at nulls last, ticket_id) as ticket_rank_for_investor
from build_ticket_fact fact
left join nearest_fund_close nearest using (ticket_id)
left join resolve_countries on source_country_name = country
left join clean_countries on cca3 = place_id
where investor_id is not null
window own as (partition by investor_id)
