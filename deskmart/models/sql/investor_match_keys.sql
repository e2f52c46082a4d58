-- Every key under which an investor can be recognised, with the strength of its method.
-- uses: enrich_investors
select
    investor_id, created_at as signed_up_at,
    unnest([1, 2, 3]) as strength,
    unnest(['email', 'rm_email', 'name']) as key_type,
    unnest([email, rm_email, lower(full_name)]) as key_value
from enrich_investors
