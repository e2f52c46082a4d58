-- uses: investor_match_keys, requester_candidates, resolve_requesters
with decided as (
    select key_type, key_value, count(distinct ticket_id) as n
    from requester_candidates join resolve_requesters using (ticket_id)
    where key_type = resolution_method group by all
)
select
    key_type, key_value, count(*) as candidates,
    first(investor_id order by signed_up_at desc nulls first, investor_id) as chosen_investor_id,
    coalesce(max(n), 0) as tickets
from investor_match_keys left join decided using (key_type, key_value)
where key_value is not null group by all having count(*) > 1
