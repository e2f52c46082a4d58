-- uses: clean_investors
with recursive links as (
    select a.investor_id as src, b.investor_id as dst
    from clean_investors a join clean_investors b using (email) where email <> ''
    union
    select a.investor_id, b.investor_id
    from clean_investors a join clean_investors b using (user_id) where user_id <> ''
),
reach(investor_id, other) as (
    select investor_id, investor_id from investors
    union
    select dst, other from reach join links on src = investor_id where other < dst
)
select investor_id, min(other) as person_id, count(*) over (partition by min(other)) as profiles
from reach group by investor_id
