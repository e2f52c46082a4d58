select rm_id, partner_id, trim(name, ' ') as rm_name, lower(trim(email, ' ')) as email
from relationship_managers
