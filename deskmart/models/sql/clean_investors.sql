select * replace (
    lower(trim(email, ' ')) as email,
    trim(full_name, ' ') as full_name,
    trim(country, ' ') as country,
    nullif(trim(relationship_manager_id, ' '), '') as relationship_manager_id
)
from investors
