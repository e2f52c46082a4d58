-- uses: schema_checks, warehouse_assertions
select
    *,
    (select bool_and(passed) from schema_checks where severity = 'error')
        and (select bool_and(passed) from warehouse_assertions) as deployable
from (
    select
        model, if(model in ('build_ticket_fact', 'build_ticket_analysis'), 'analytics', 'intermediate') as layer,
        checked_rows as row_count, count(*) as checks, count(*) filter (not passed) as failed_checks
    from schema_checks group by all
    union all
    select 'clean_tickets', 'staging', count(*), 0, 0 from tickets
)
