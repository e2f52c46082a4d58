-- uses: resolve_requesters, requester_candidates
with back_then as (
    select distinct on (ticket_id) ticket_id, investor_id as investor_id_then, key_type
    from requester_candidates where signed_up_at <= created_at
    order by ticket_id, strength, signed_up_at desc, investor_id
)
select
    ticket_id, investor_id, resolution_method,
    date_diff('microsecond', t.created_at, i.created_at) / 3.6e9 as hours_before_signup,
    investor_id_then, coalesce(key_type, 'unresolved') as method_then
from tickets t
join resolve_requesters using (ticket_id)
join investors i on investor_id = resolved_investor_id
left join back_then using (ticket_id)
where t.created_at < i.created_at
