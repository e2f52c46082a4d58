-- uses: build_ticket_fact, enrich_investors
with named as (
    select ticket_id, count(*) as n, min(i.investor_id) as first_id
    from build_ticket_fact t join enrich_investors i on rm_email = requester_email
    where full_name <> '' and case when contains(lower(subject), lower(full_name)) then regexp_matches(
        lower(subject), '(^|[^\pL\p{Nd}])' || regexp_escape(lower(full_name)) || '($|[^\pL\p{Nd}])'
    ) end
    group by ticket_id
)
select
    ticket_id, investor_id as default_investor_id, coalesce(n, 0) as named_investors,
    if(n = 1, first_id, null) as named_investor_id, coalesce(named_investor_id <> investor_id, false) as reassigned
from build_ticket_fact left join named using (ticket_id) where resolution_method = 'rm_email'
