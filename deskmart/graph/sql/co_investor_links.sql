-- Every pair of repeated co-investors, in both directions.
-- uses: co_investor_pairs
select unnest([investor_a, investor_b]) as src, unnest([investor_b, investor_a]) as dst from co_investor_pairs
