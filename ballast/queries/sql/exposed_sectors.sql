WITH exposure AS (
    SELECT s.*, sector, avg(list_avg([
        if(grants < 1, grant_dependency, NULL), if(programs < 1, program_revenue_share, NULL),
        if(investments < 1, investment_share, NULL), if(government < 1, gov_grant_share, NULL)])) AS mean_dependency
    FROM master_table, (SELECT * FROM shock_scenarios) s
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY scenario ORDER BY mean_dependency DESC, sector))::INT AS exposure_rank
    FROM exposure WHERE mean_dependency IS NOT NULL
), mix AS (
    SELECT sector, revenue_stream, coalesce(sum(amount), 0) / sum(total_revenue_cy) AS stream_share
    FROM master_table UNPIVOT INCLUDE NULLS (amount FOR revenue_stream IN (
        contributions_grants_cy, government_grants_amt, program_service_rev_cy, investment_income_cy, other_revenue_cy))
    GROUP BY ALL
)
SELECT scenario, sector, revenue_stream, exposure_rank, mean_dependency, stream_share,
    CASE revenue_stream WHEN 'contributions_grants_cy' THEN grants WHEN 'program_service_rev_cy' THEN programs
        WHEN 'investment_income_cy' THEN investments WHEN 'government_grants_amt' THEN government ELSE 1 END < 1
        AS is_shocked
FROM ranked JOIN mix USING (sector)
WHERE exposure_rank <= 3
