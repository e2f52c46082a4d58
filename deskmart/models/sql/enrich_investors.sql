-- uses: clean_investors, clean_managers, clean_entities, clean_partners
select
    person.* exclude (entity_id), manager.rm_name, manager.email as rm_email,
    holding.* exclude (partner_id), holding.partner_id, firm.* exclude (partner_id)
from clean_investors person
left join clean_managers manager on manager.rm_id = person.relationship_manager_id
left join clean_entities holding on holding.entity_id = person.entity_id
left join clean_partners firm on firm.partner_id = holding.partner_id
