-- uses: resolve_countries, clean_investors, build_ticket_analysis
select
    source_country_name,
    (select count(*) from clean_investors where country = source_country_name) as investors,
    (select count(*) from build_ticket_analysis where investor_country_raw = source_country_name) as tickets
from resolve_countries where match_method = 'unresolved'
