-- Every investor with their country code, region and subregion.
-- uses: enrich_investors, resolve_countries, clean_countries
select investor_id, partner_id, place_id, region, subregion
from enrich_investors
left join resolve_countries on source_country_name = country
left join clean_countries on cca3 = place_id
