-- uses: ticket_tags
with total as (select count(distinct ticket_id) as n from ticket_tags),
items as (select ticket_id, tag, count(*) over (partition by tag) / (from total) as alone from ticket_tags),
found as (
    select concat_ws(',', a.tag, b.tag) as tag_set, 2 as set_size, a.alone * b.alone as independent
    from items a join items b on a.ticket_id = b.ticket_id and a.tag < b.tag
    union all
    select concat_ws(',', a.tag, b.tag, c.tag), 3, a.alone * b.alone * c.alone
    from items a
    join items b on a.ticket_id = b.ticket_id and a.tag < b.tag
    join items c on a.ticket_id = c.ticket_id and b.tag < c.tag
)
select
    tag_set, set_size, count(*) as tickets, count(*) / (from total) as support,
    count(*) / (from total) / independent as lift
from found group by tag_set, set_size, independent
having count(*) >= 2 and count(*) * 1000 >= (from total)
