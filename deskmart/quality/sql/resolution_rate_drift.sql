-- uses: build_ticket_fact
with days as (
    select
        created_date_key, count(*) as tickets, count(investor_id) as matched_tickets,
        floor(1000 * count(investor_id) / count(*) + 0.5) / 10 as matched_pct
    from build_ticket_fact where created_date_key is not null group by 1
),
flagged as (
    select
        *,
        floor(1000 * sum(matched_tickets) over weeks / sum(tickets) over weeks + 0.5) / 10 as baseline_pct,
        matched_pct < 90 as below_floor,
        created_date_key - row_number() over (partition by matched_pct < 90 order by created_date_key)::int as run
    from days
    window weeks as (order by created_date_key range between interval 28 days preceding and interval 1 day preceding)
)
select
    * exclude (run),
    if(below_floor, row_number() over (partition by below_floor, run order by created_date_key), 0)::int as days_below
from flagged
