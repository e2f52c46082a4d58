-- uses: clean_tickets, clean_partners
with best as (
    select distinct on (label) label, partner_id, partner_name
    from (select distinct lower(partner_label) as label from clean_tickets)
    join (select *, lower(partner_name) as name from clean_partners)
        on contains(label, name) or contains(name, label)
        or (length(label) >= 3 and starts_with(name, string_split(label, ' ')[1]))
    order by label, length(partner_name), partner_name, partner_id
)
select ticket_id, partner_label, partner_id, partner_name
from clean_tickets left join best on label = lower(partner_label)
where partner_label is not null
