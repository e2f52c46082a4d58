-- uses: clean_tickets
with dated as (select topic_category, created_at::date as created_date from clean_tickets where created_at is not null),
days as (
    select unnest(generate_series(min(created_date), max(created_date), interval 1 day))::date as created_date
    from dated
),
counted as (
    select topic_category, created_date, coalesce(raised, 0) as tickets
    from (select * from (select distinct topic_category from dated), days)
    left join (select *, count(*) as raised from dated group by all) using (topic_category, created_date)
),
based as (
    select
        *,
        if(count(*) over weeks = 28, avg(tickets) over weeks, null) as baseline_mean,
        if(count(*) over weeks = 28, stddev_samp(tickets) over weeks, null) as baseline_stddev
    from counted
    window weeks as (partition by topic_category order by created_date rows between 28 preceding and 1 preceding)
)
select
    *, (tickets - baseline_mean) / nullif(baseline_stddev, 0) as z_score,
    coalesce(abs(z_score) > 3, false) as is_anomaly
from based
