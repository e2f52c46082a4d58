-- Every investor that any method finds for a ticket.
-- uses: untitled_tickets, investor_match_keys
select ticket_id, created_at, k.*
from (
    select ticket_id, created_at, unnest([1, 2, 3]) as strength,
        unnest([requester_email, requester_email, untitled]) as key_value
    from untitled_tickets
) t
join investor_match_keys k on k.strength = t.strength and k.key_value = t.key_value
