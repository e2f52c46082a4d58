select distinct on (u.ticket_id, updated_at)
    u.ticket_id, updated_at, lower(trim(u.status, ' ')) as status, change_id, changed_at, changed_by
from ticket_updates u
left join ticket_status_history h
    on h.ticket_id = u.ticket_id and lower(trim(h.status, ' ')) = lower(trim(u.status, ' '))
    and changed_at between updated_at - interval 1 hour and updated_at
order by u.ticket_id, updated_at, changed_at desc, change_id desc
