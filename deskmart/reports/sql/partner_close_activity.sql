-- uses: build_ticket_analysis
with taken as (
    select partner_id, created_at::date as day, days_to_close
    from build_ticket_analysis where partner_id is not null and created_at is not null
),
period as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from taken),
run_ups as (
    select distinct partner_id, day, true as is_run_up
    from fund_closes join period on scheduled_close_date - day between 1 and 7
),
counted as (
    select
        partner_id, count(*) as tickets, count(days_to_close) / count(*) as adjacent_share,
        (select count(*) from run_ups r where r.partner_id = t.partner_id) as run_up_days,
        count(is_run_up) as run_up_tickets
    from taken t left join run_ups using (partner_id, day) group by t.partner_id
)
select
    *, run_up_tickets / nullif(run_up_days, 0) as run_up_rate,
    (tickets - run_up_tickets) / nullif((select count(*) from period) - run_up_days, 0) as other_rate
from counted
