-- uses: clean_fund_closes, clean_partners
select
    close_id, fund_id, fund_name, partner_id, partner_name,
    close_number, scheduled_close_date, close_status, total_committed_aum
from clean_fund_closes left join clean_partners using (partner_id)
