-- uses: clean_tickets, resolve_requesters, manager_ticket_attribution, requester_email_aliases
-- uses: score_requester_matches, investor_identity_clusters, enrich_investors, resolve_countries, match_partner_labels
with offers as (
    select ticket_id, 1 as step, 'subject' as link_method, named_investor_id as investor_id
    from manager_ticket_attribution
    union all select ticket_id, 2, resolution_method, resolved_investor_id from resolve_requesters
    union all select ticket_id, 3, 'alias', investor_id
    from clean_tickets join requester_email_aliases using (requester_email) where is_alias
    union all select ticket_id, 4, 'scored', investor_id
    from score_requester_matches where confidence >= 0.5 and coalesce(margin, 1) > 0
),
links as (select distinct on (ticket_id) * from offers where investor_id is not null order by ticket_id, step)
select
    exact.ticket_id, coalesce(link_method, 'unresolved') as link_method, links.investor_id, user_id, person_id,
    coalesce(profile.partner_id, label.partner_id) as partner_id, place_id,
    links.investor_id is distinct from resolved_investor_id as is_changed
from resolve_requesters exact
left join links on links.ticket_id = exact.ticket_id
left join match_partner_labels label on label.ticket_id = exact.ticket_id
left join enrich_investors profile on profile.investor_id = links.investor_id
left join investor_identity_clusters person on person.investor_id = links.investor_id
left join resolve_countries on source_country_name = profile.country
