-- The version of each ticket that the last daily run to pick it up saw, or else the snapshot's.
with known as (
    select distinct on (run_date, ticket_id) *
    from (select distinct received_at::date as run_date from ticket_updates)
    join (from tickets union all by name from ticket_updates) on received_at is null or received_at::date <= run_date
    order by run_date, ticket_id, updated_at desc nulls last
)
select distinct on (ticket_id) *
from (from tickets union all by name (from known where created_at::date = run_date))
order by ticket_id, run_date desc nulls last
