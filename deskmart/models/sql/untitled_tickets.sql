-- Clean tickets with the requester's name in lower case and less one title.
-- uses: clean_tickets
select *, regexp_replace(lower(requester_name), '^(mr|mrs|ms|dr|miss|prof|sir|lady)\.?[[:space:]]+', '') as untitled
from clean_tickets
