-- uses: clean_tickets, resolve_requesters, enrich_investors, match_partner_labels
select
    ticket_id, ticket.created_at::date as created_date_key, investor_id, entity_id,
    if(person.partner_id is null, label.partner_id, person.partner_id) as partner_id,
    requester_type, resolution_method, has_relationship_manager, requester_email, requester_name,
    full_name as investor_name, country, entity_name, entity_type, kyc_status,
    if(person.partner_id is null, label.partner_name, person.partner_name) as partner_name, partner_type,
    subject, status, priority, ticket.created_at, resolved_at, tags, primary_topic, topic_category,
    ticket.partner_label, resolution_hours
from clean_tickets ticket
join resolve_requesters using (ticket_id)
left join match_partner_labels label using (ticket_id)
left join enrich_investors person on investor_id = resolved_investor_id
