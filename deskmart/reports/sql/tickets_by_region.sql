-- uses: placed_investors, resolve_requesters
select
    case grouping(region, subregion, place_id)
        when 0 then 'country' when 1 then 'subregion' when 3 then 'region' else 'total'
    end as level,
    region, subregion, place_id,
    count(distinct investor_id) as investors, count(distinct resolved_investor_id) as requesting_investors,
    count(ticket_id) as tickets, count(ticket_id) / count(distinct investor_id) as tickets_per_investor
from placed_investors left join resolve_requesters on resolved_investor_id = investor_id
group by rollup (region, subregion, place_id)
having count(*) > 0
