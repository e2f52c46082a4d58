-- uses: similar_name_candidates, clean_tickets, enrich_investors, match_partner_labels
with scored as (
    select
        ticket_id, investor_id, i.created_at,
        3 - distance
            + if(nullif(regexp_extract(requester_email, '@[^@]+$'), '') = regexp_extract(email, '@[^@]+$'), 3, 0)
            + if(l.partner_id = i.partner_id, 5, 0)
            + if(abs(date_diff('microsecond', i.created_at, t.created_at)) <= 8.64e10, 1, 0) as points
    from similar_name_candidates
    join clean_tickets t using (ticket_id)
    join enrich_investors i using (investor_id)
    left join match_partner_labels l using (ticket_id)
)
select
    ticket_id, first(investor_id order by points desc, created_at desc nulls first, investor_id) as investor_id,
    max(points) as points, max(points) / 12 as confidence, count(*) as candidates,
    max(points) - list(points order by points desc)[2] as margin
from scored group by ticket_id
