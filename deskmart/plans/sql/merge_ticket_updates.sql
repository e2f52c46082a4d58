select * exclude (received_at), count(distinct updated_at) over (partition by ticket_id) as versions
from (from tickets union all by name from ticket_updates)
qualify row_number() over (partition by ticket_id order by updated_at desc nulls last) = 1
