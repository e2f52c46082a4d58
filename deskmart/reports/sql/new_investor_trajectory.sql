-- uses: build_ticket_analysis
select
    ticket_number, topic_category, count(*) as tickets,
    count(*) / sum(count(*)) over (partition by ticket_number) as share,
    avg(resolution_hours) as mean_resolution_hours,
    avg(date_diff('microsecond', i.created_at, t.created_at) / 8.64e10) as mean_days_since_signup
from (select *, least(ticket_rank_for_investor, 10)::int as ticket_number from build_ticket_analysis) t
join investors i using (investor_id)
group by ticket_number, topic_category
