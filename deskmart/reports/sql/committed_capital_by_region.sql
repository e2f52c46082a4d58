-- uses: placed_investors, clean_fund_closes
with portions as (
    select region, total_committed_aum / count(*) over (partition by close_id) as portion
    from clean_fund_closes left join placed_investors using (partner_id)
    where total_committed_aum > 0 and close_status is distinct from 'cancelled'
)
select region, sum(portion) as capital, sum(portion) / sum(sum(portion)) over () as share
from portions group by region
