-- uses: status_transitions
select
    this.ticket_id, this.change_id, this.to_status as status, this.changed_at as valid_from,
    later.changed_at as valid_to, later.step is null as is_current
from status_transitions this
left join status_transitions later on later.ticket_id = this.ticket_id and later.step = this.step + 1
