select * replace (trim(fund_name, ' ') as fund_name, lower(trim(close_status, ' ')) as close_status)
from fund_closes
