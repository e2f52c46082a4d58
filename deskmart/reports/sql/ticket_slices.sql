-- uses: build_ticket_analysis
select
    grouping(partner_type, entity_type, investor_region, topic_category, priority)::int as pooled_mask,
    partner_type, entity_type, investor_region, topic_category, priority,
    count(*) as tickets, count(distinct investor_id) as investors, avg(resolution_hours) as mean_hours
from build_ticket_analysis
group by cube (partner_type, entity_type, investor_region, topic_category, priority)
having count(*) > 0
