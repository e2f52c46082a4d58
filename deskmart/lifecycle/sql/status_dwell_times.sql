-- uses: status_periods
select
    status, date_trunc('week', valid_from)::date as week_start,
    count(valid_to) as finished_stays, count(*) filter (is_current) as unfinished_stays, avg(stay) as mean_hours,
    quantile_cont(stay, 0.5) as median_hours, quantile_cont(stay, 0.9) as p90_hours
from (select *, date_diff('microsecond', valid_from, valid_to) / 3.6e9 as stay from status_periods)
group by all
