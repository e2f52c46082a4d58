-- The analyst rows whose investor has a time zone, with its exact offset as an interval.
-- uses: build_ticket_analysis
select *, to_minutes(round(investor_timezone_offset_hours * 60)::int) as shift
from build_ticket_analysis where investor_timezone_offset_hours is not null
