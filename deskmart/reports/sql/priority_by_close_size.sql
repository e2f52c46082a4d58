-- uses: build_ticket_analysis
with cells as (
    select
        case
            when total_committed_aum >= 250000000 then 'large'
            when total_committed_aum >= 50000000 then 'medium'
            when total_committed_aum is not null then 'small'
            else 'unknown'
        end as size_band,
        priority, count(*) as tickets
    from build_ticket_analysis where days_to_close is not null group by all
)
select
    *, tickets / sum(tickets) over (partition by size_band) as share_of_band,
    share_of_band / (sum(tickets) over (partition by priority) / sum(tickets) over ()) as lift
from cells
