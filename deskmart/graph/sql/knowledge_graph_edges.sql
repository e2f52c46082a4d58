-- uses: resolve_requesters, clean_investors
select 'investor_close' as edge_type, investor_id as source_id, close_id as target_id,
    count(distinct commitment_id) as weight
from commitments join investors using (investor_id) join fund_closes using (close_id) group by all
union all
select 'ticket_investor', ticket_id::text, resolved_investor_id, 1
from resolve_requesters where resolved_investor_id is not null
union all
select 'investor_entity', investor_id, entity_id, 1 from investors join entities using (entity_id)
union all
select 'investor_manager', investor_id, rm_id, 1
from clean_investors join relationship_managers on rm_id = relationship_manager_id
union all
select 'entity_partner', entity_id, partner_id, 1 from entities join partners using (partner_id)
union all
select 'manager_partner', rm_id, partner_id, 1 from relationship_managers join partners using (partner_id)
union all
select 'close_partner', close_id, partner_id, 1 from fund_closes join partners using (partner_id)
union all
select 'close_fund', close_id, fund_id, 1 from fund_closes where fund_id is not null
