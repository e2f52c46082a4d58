-- rerun: clean_updates = clean_tickets with ticket_updates as tickets
select
    time_bucket(interval 15 minutes, updated_at) - to_minutes(15 * back) as span_start, topic_category,
    count(*) as updates, count(*) filter (priority = 'urgent') as urgent_updates
from (select distinct * from clean_updates), range(4) quarters(back)
group by all
