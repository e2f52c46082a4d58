-- uses: build_ticket_analysis
with daily as (
    select
        investor_region, hour(created_at) as h, created_at::date as created_date, count(*) as n,
        count(*) filter (ticket_created_local_hour between 9 and 17) as in_office
    from build_ticket_analysis
    where investor_region is not null and ticket_created_local_hour is not null
    group by all
)
select
    investor_region, h::int as utc_hour, coalesce(sum(n), 0)::bigint as tickets,
    coalesce(sum(in_office), 0)::bigint as local_office_tickets, coalesce(max(n), 0) as peak_day_tickets,
    coalesce(sum(n), 0) / sum(sum(n)) over (partition by investor_region) as share_of_region
from (select distinct investor_region, unnest(range(24)) as h from daily) left join daily using (investor_region, h)
group by investor_region, h
