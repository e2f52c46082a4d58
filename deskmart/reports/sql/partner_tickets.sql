-- The fact rows with both an investor and a partner.
-- uses: build_ticket_fact
select * from build_ticket_fact where investor_id is not null and partner_id is not null
