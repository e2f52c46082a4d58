-- The fact that a full build would make of the tickets as they stand after the change feed.
-- uses: merge_ticket_updates
-- rerun: rebuilt_fact = build_ticket_fact with merge_ticket_updates as tickets
select * from rebuilt_fact
