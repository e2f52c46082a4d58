-- uses: status_transitions
select
    opening.ticket_id, opening.changed_at as opened_at, opening.changed_at + interval 4 hours as due_at,
    response.changed_at as responded_at
from status_transitions opening
left join status_transitions response on response.ticket_id = opening.ticket_id and response.step = 2
where opening.step = 1 and opening.to_status = 'open'
    and coalesce(responded_at, (select max(changed_at) from ticket_status_history)) > due_at
