with trimmed as (
    select trim(columns(*), ' ') from countries c
    qualify c.cca3 = min(c.cca3) over (partition by upper(trim(c.cca3, ' ')))
)
select
    * replace (upper(cca3) as cca3, upper(cca2) as cca2),
    case
        when primary_timezone = 'UTC' then 0
        when regexp_full_match(primary_timezone, 'UTC[+-][0-9]{1,2}:[0-9]{1,2}')
            then if(primary_timezone[4] = '-', -1, 1)
                * list_dot_product(string_split(primary_timezone[5:], ':')::double[], [60, 1]) / 60
    end as timezone_offset_hours
from trimmed
