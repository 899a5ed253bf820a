-- Every scenario of every family: the standard five, the analysts' own, the sweep, and two more.
WITH valid_settings AS (
    SELECT scenario_id, revenue_stream, CASE WHEN drop_pct BETWEEN 0 AND 100 THEN 1 - drop_pct / 100 END AS kept
    FROM shock_settings
), sweep AS (
    SELECT unnest(['grant', 'program', 'investment', 'government', 'combined']) AS kind, range AS pct,
        1 - range / 100 AS kept
    FROM range(0, 101, 5)
)
SELECT 'standard' AS family, * FROM shock_scenarios
UNION ALL SELECT 'none', NULL, 1, 1, 1, 1
UNION ALL SELECT 'netted', NULL, 0.8, 0.8, 0.8, 1
UNION ALL
SELECT 'custom', scenario_id::VARCHAR,
    coalesce(max(kept) FILTER (revenue_stream = 'contributions_grants_cy'), 1),
    coalesce(max(kept) FILTER (revenue_stream = 'program_service_rev_cy'), 1),
    coalesce(max(kept) FILTER (revenue_stream = 'investment_income_cy'), 1),
    coalesce(max(kept) FILTER (revenue_stream = 'government_grants_amt'), 1)
FROM valid_settings GROUP BY scenario_id
UNION ALL
SELECT 'sweep', kind || ' ' || pct,
    if(kind IN ('grant', 'combined'), kept, 1), if(kind IN ('program', 'combined'), kept, 1),
    if(kind IN ('investment', 'combined'), kept, 1), if(kind IN ('government', 'combined'), kept, 1)
FROM sweep
