select
    * replace (
        lower(trim(requester_email, ' ')) as requester_email,
        trim(requester_name, ' ') as requester_name,
        trim(subject, ' ') as subject,
        lower(trim(status, ' ')) as status,
        lower(trim(priority, ' ')) as priority,
        trim(tags, ' ') as tags,
        nullif(trim(partner_label, ' '), '') as partner_label
    ),
    date_diff('microsecond', created_at, resolved_at) / 3.6e9 as resolution_hours,
    coalesce(
        list_filter(
            ['kyc', 'commitment', 'payment', 'e-signature', 'documents',
             'onboarding', 'fund-info', 'portal', 'access', 'account'],
            lambda topic: contains(tags, topic)
        )[1],
        'other'
    ) as primary_topic,
    case
        when regexp_matches(tags, 'kyc|onboarding') then 'compliance'
        when regexp_matches(tags, 'commitment|payment|e-signature|documents') then 'close_critical'
        when regexp_matches(tags, 'fund-info') then 'pre_investment'
        when regexp_matches(tags, 'portal|access|account') then 'platform'
        else 'other'
    end as topic_category
from tickets
