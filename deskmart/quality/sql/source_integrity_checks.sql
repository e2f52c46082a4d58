-- uses: clean_tickets, clean_investors, clean_entities
with tested(table_name, column_name, value, ok) as (
    select 'investors', 'entity_id', entity_id, entity_id in (select entity_id from entities) from investors
    union all
    select 'investors', 'relationship_manager_id', relationship_manager_id,
        relationship_manager_id in (select rm_id from relationship_managers)
    from clean_investors
    union all
    select 'entities', 'partner_id', partner_id, partner_id in (select partner_id from partners) from entities
    union all
    select 'relationship_managers', 'partner_id', partner_id, partner_id in (select partner_id from partners)
    from relationship_managers
    union all
    select 'fund_closes', 'partner_id', partner_id, partner_id in (select partner_id from partners) from fund_closes
    union all
    select 'countries', 'cca2', trim(cca2, ' '), length(trim(cca2, ' ')) = 2 from countries
    union all
    select 'countries', 'cca3', trim(cca3, ' '), length(trim(cca3, ' ')) = 3 from countries
    union all
    select 'tickets', 'status', status, status in ('open', 'pending', 'resolved', 'closed') from clean_tickets
    union all
    select 'entities', 'entity_type', entity_type,
        entity_type in ('individual', 'trust', 'corporate', 'pension_fund', 'foundation')
    from clean_entities
),
declared(table_name, column_name, rule) as (
    values
        ('investors', 'entity_id', 'relationship'), ('investors', 'relationship_manager_id', 'relationship'),
        ('entities', 'partner_id', 'relationship'), ('relationship_managers', 'partner_id', 'relationship'),
        ('fund_closes', 'partner_id', 'relationship'),
        ('countries', 'cca2', 'length'), ('countries', 'cca3', 'length'),
        ('tickets', 'status', 'accepted_values'), ('entities', 'entity_type', 'accepted_values')
)
select
    table_name, column_name, rule, count(value) as checked_rows, count(value) filter (not ok) as failing_rows,
    count(distinct value) filter (not ok) as failing_values, failing_rows = 0 as passed
from declared left join tested using (table_name, column_name)
group by table_name, column_name, rule
