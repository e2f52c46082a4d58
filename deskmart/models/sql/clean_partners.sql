select * replace (trim(partner_name, ' ') as partner_name, lower(trim(partner_type, ' ')) as partner_type)
from partners
