-- uses: clean_investors, clean_countries
with found as (
    select
        country,
        (select min(cca3) from clean_countries where lower(common_name) = lower(country)) as by_common,
        (select min(cca3) from clean_countries where lower(official_name) = lower(country)) as by_official,
        (
            select arg_min(cca3, rule_id) from country_aliases
            where case match_kind
                when 'equals' then lower(country) = match_text
                when 'prefix' then starts_with(lower(country), match_text)
                when 'contains' then contains(lower(country), match_text)
            end
        ) as by_rule
    from (select distinct country from clean_investors where country <> '')
)
select
    country as source_country_name,
    coalesce(by_common, by_official, by_rule) as place_id,
    case place_id
        when by_common then 'common_name' when by_official then 'official_name' when by_rule then 'fallback'
        else 'unresolved'
    end as match_method
from found
