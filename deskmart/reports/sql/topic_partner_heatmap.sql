-- uses: partner_tickets
select
    p.partner_id, t.primary_topic, coalesce(cell.n, 0) as tickets, coalesce(cell.n, 0) / p.n as partner_share,
    t.n / (select count(*) from partner_tickets) as overall_share,
    (coalesce(cell.n, 0) / p.n) / (t.n / (select count(*) from partner_tickets)) as lift
from (select partner_id, count(*) as n from partner_tickets group by 1) p
join (select primary_topic, count(*) as n from partner_tickets group by 1) t on true
left join (select partner_id, primary_topic, count(*) as n from partner_tickets group by 1, 2) cell
    on cell.partner_id = p.partner_id and cell.primary_topic = t.primary_topic
