with changes as (
    select * from (select distinct * replace (lower(trim(status, ' ')) as status) from ticket_status_history)
    qualify status is distinct from lag(status) over (partition by ticket_id order by changed_at, change_id)
)
select
    ticket_id, row_number() over in_order::int as step, change_id, lag(status) over in_order as from_status,
    status as to_status, changed_at, changed_by,
    date_diff('microsecond', lag(changed_at) over in_order, changed_at) / 3.6e9 as hours_in_previous,
    coalesce(from_status in ('resolved', 'closed') and status in ('open', 'pending'), false) as is_reopen
from changes window in_order as (partition by ticket_id order by changed_at, change_id)
