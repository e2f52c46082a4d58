-- uses: build_ticket_fact
with bound as (
    select
        requester_email as email, min(entity_id) as entity, count(*) as tickets, list(investor_id) as investors,
        count(*) over (partition by min(entity_id)) as entity_addresses
    from build_ticket_fact
    where resolution_method in ('email', 'name') and entity_id is not null and contains(requester_email, '@')
    group by 1 having count(distinct entity_id) = 1
)
select
    a.email as email_a, b.email as email_b, a.entity as entity_id, a.tickets as tickets_a, b.tickets as tickets_b,
    a.entity_addresses, list_has_any(a.investors, b.investors) as same_investor
from bound a join bound b on a.entity = b.entity and a.email < b.email
