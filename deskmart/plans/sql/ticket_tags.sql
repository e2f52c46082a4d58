with pieces as (
    select ticket_id, lower(trim(unnest(parts), ' ')) as tag, generate_subscripts(parts, 1) as place
    from (select ticket_id, string_split(tags, ',') as parts from tickets)
)
select
    ticket_id, tag, rank() over (partition by ticket_id order by min(place))::int as tag_position,
    case
        when tag in ('kyc', 'onboarding') then 'compliance'
        when tag in ('commitment', 'payment', 'e-signature', 'documents') then 'close_critical'
        when tag = 'fund-info' then 'pre_investment'
        when tag in ('portal', 'access', 'account') then 'platform'
        else 'other'
    end as tag_category
from pieces where tag <> '' group by ticket_id, tag
