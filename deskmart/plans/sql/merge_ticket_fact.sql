-- uses: current_ticket_fact
select * from current_ticket_fact
