WITH shocked AS (
    SELECT scenario_id, list(revenue_stream) AS streams FROM shock_settings
    WHERE drop_pct BETWEEN 0 AND 100 AND revenue_stream <> 'other_revenue_cy'
    GROUP BY scenario_id
), exposure AS (
    SELECT scenario_id, streams, sector, avg(list_avg([
        if('contributions_grants_cy' IN streams, grant_dependency, NULL),
        if('program_service_rev_cy' IN streams, program_revenue_share, NULL),
        if('investment_income_cy' IN streams, investment_share, NULL),
        if('government_grants_amt' IN streams, gov_grant_share, NULL)])) AS mean_dependency
    FROM master_table, shocked
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY scenario_id ORDER BY mean_dependency DESC, sector))::INT AS exposure_rank
    FROM exposure WHERE mean_dependency IS NOT NULL
), mix AS (
    SELECT sector, revenue_stream, coalesce(sum(amount), 0) / sum(total_revenue_cy) AS stream_share
    FROM master_table UNPIVOT INCLUDE NULLS (amount FOR revenue_stream IN (
        contributions_grants_cy, government_grants_amt, program_service_rev_cy, investment_income_cy, other_revenue_cy))
    GROUP BY ALL
)
SELECT scenario_id, sector, revenue_stream, exposure_rank, mean_dependency, stream_share,
    revenue_stream IN streams AS is_shocked
FROM ranked JOIN mix USING (sector)
WHERE exposure_rank <= 3
