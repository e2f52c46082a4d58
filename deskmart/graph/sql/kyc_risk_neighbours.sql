-- uses: knowledge_graph_edges, clean_entities
with rates as (
    select partner_id, count(*) filter (kyc_status = 'failed') / count(*) as failure_rate from clean_entities group by 1
)
select
    partner_id, near.source_id as investor_id, failure_rate,
    bool_or(near.edge_type = 'investor_entity') as via_entity,
    bool_or(near.edge_type = 'investor_manager') as via_manager,
    bool_or(near.edge_type = 'investor_close') as via_close
from knowledge_graph_edges near
join knowledge_graph_edges far
    on far.source_id = near.target_id and far.edge_type = replace(near.edge_type, 'investor_', '') || '_partner'
join rates on partner_id = far.target_id
where failure_rate > 0.1 group by all
