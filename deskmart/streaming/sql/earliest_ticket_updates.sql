-- The first version of every ticket in the change feed.
select distinct on (ticket_id) * from ticket_updates order by ticket_id, updated_at
