-- uses: requester_candidates, clean_investors
with winners as (
    select distinct on (ticket_id) ticket_id, investor_id, key_type
    from requester_candidates
    order by ticket_id, strength, signed_up_at desc nulls first, investor_id
)
select
    ticket_id,
    if(key_type is null, 'unresolved', 'investor') as requester_type,
    coalesce(key_type, 'unresolved') as resolution_method,
    relationship_manager_id is not null as has_relationship_manager,
    investor_id as resolved_investor_id,
    entity_id as resolved_entity_id
from tickets left join winners using (ticket_id) left join clean_investors using (investor_id)
