-- uses: partner_tickets, clean_entities
select
    partner_id,
    count(*) filter (topic_category = 'compliance') as compliance,
    count(*) filter (topic_category = 'close_critical') as close_critical,
    count(*) filter (topic_category = 'pre_investment') as pre_investment,
    count(*) filter (topic_category = 'platform') as platform,
    count(*) filter (topic_category = 'other') as other,
    compliance / count(*) as compliance_share,
    (select count(*) from clean_entities e where e.partner_id = t.partner_id) as entities,
    (select count(*) from clean_entities e where e.partner_id = t.partner_id and kyc_status is distinct from 'approved')
        as unapproved_entities
from partner_tickets t group by partner_id
