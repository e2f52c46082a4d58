-- uses: latest_ticket_updates
-- rerun: live_fact = build_ticket_fact with latest_ticket_updates as tickets
select live_fact.*, updated_at from live_fact join latest_ticket_updates using (ticket_id)
