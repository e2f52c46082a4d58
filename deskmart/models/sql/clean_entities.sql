select * replace (
    trim(entity_name, ' ') as entity_name,
    lower(trim(entity_type, ' ')) as entity_type,
    lower(trim(kyc_status, ' ')) as kyc_status
)
from entities
