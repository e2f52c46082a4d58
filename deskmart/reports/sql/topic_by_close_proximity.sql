-- uses: build_ticket_analysis
with cells as (
    select
        case
            when days_to_close >= 8 then 'month_before'
            when days_to_close >= 1 then 'week_before'
            when days_to_close = 0 then 'close_day'
            when days_to_close >= -7 then 'week_after'
            when days_to_close >= -30 then 'month_after'
            else 'no_close'
        end as phase,
        topic_category, count(*) as tickets
    from build_ticket_analysis group by all
)
select
    *, tickets / sum(tickets) over (partition by phase) as share_of_phase,
    share_of_phase / (sum(tickets) over (partition by topic_category) / sum(tickets) over ()) as lift
from cells
