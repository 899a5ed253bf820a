WITH measures AS (
    SELECT ein, tax_year, program_expense_ratio, revenue_growth, resilience_score,
        CASE WHEN contributions_grants_cy > 0 THEN program_svc_expenses / contributions_grants_cy END
            AS program_leverage,
        (coalesce(employees, 0) + coalesce(volunteers, 0)) / (total_revenue_cy / 1000000) AS community_reach
    FROM scored_master
), ranked AS (
    SELECT *,
        (rank() OVER (PARTITION BY measure ORDER BY value) + (count(*) OVER (PARTITION BY measure, value) - 1) / 2)
            / count(*) OVER (PARTITION BY measure) AS pctile
    FROM measures UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (ein, tax_year))))
)
SELECT ein, tax_year,
    max(value) FILTER (measure = 'program_leverage') AS program_leverage,
    max(value) FILTER (measure = 'community_reach') AS community_reach,
    max(pctile) FILTER (measure = 'program_expense_ratio') AS efficiency_pctile,
    max(pctile) FILTER (measure = 'revenue_growth') AS growth_pctile,
    max(pctile) FILTER (measure = 'program_leverage') AS leverage_pctile,
    max(pctile) FILTER (measure = 'community_reach') AS reach_pctile,
    max(pctile) FILTER (measure = 'resilience_score') AS sustainability_pctile,
    (efficiency_pctile * 0.25 + growth_pctile * 0.20 + leverage_pctile * 0.20 + reach_pctile * 0.15
        + sustainability_pctile * 0.20) * 100 AS impact_score
FROM ranked
GROUP BY ein, tax_year
