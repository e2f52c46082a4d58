-- uses: clean_tickets
with tested as (
    select
        ticket_id,
        created_at is null as missing_created_at,
        resolved_at < created_at as resolved_before_created,
        resolution_hours not between 0 and 8760 as hours_out_of_range,
        priority not in ('low', 'medium', 'high', 'urgent') as unknown_priority,
        status not in ('open', 'pending', 'resolved', 'closed') as unknown_status,
        topic_category = 'other' as unknown_topic
    from clean_tickets
)
select ticket_id, rule, count(*) over (partition by ticket_id)::int as rules_broken
from (unpivot tested on columns(* exclude ticket_id) into name rule value broken)
where broken
