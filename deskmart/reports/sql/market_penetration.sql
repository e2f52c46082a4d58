-- uses: placed_investors, clean_countries
with counted as (
    select
        cca3 as place_id, common_name as country, region,
        (select count(*) from placed_investors i where i.place_id = c.cca3) as investors,
        (
            select max(addressable_wealth) from country_wealth w
            where upper(trim(w.cca3, ' ')) = c.cca3 and addressable_wealth > 0
        ) as addressable_wealth
    from clean_countries c
),
compared as (
    select
        *,
        (sum(investors) filter (addressable_wealth is not null) over ())::double
            * (addressable_wealth / sum(addressable_wealth::double) over ()) as expected_investors,
        median(investors) over (partition by region) as peers
    from counted
)
select
    * exclude (peers), expected_investors - investors as investor_shortfall,
    investors / nullif(expected_investors, 0) as penetration_index,
    investors < expected_investors / 2 and investor_shortfall > 2 * sqrt(expected_investors) as is_under_penetrated,
    investors < peers / 2 and peers - investors > 2 * sqrt(peers) as is_below_regional_peers
from compared
