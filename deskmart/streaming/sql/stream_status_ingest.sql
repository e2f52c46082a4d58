select distinct
    change_id, ticket_id, lower(trim(h.status, ' ')) as status, changed_at, changed_by,
    if(lower(trim(h.status, ' ')) in ('open', 'pending', 'resolved', 'closed'), 'accepted', 'quarantine')
        as destination,
    received_at > changed_at + interval 24 hours as is_late
from ticket_status_history h
