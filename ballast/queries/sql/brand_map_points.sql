SELECT ein, tax_year, program_expense_ratio, if(reserve_months > 36, 36, reserve_months) AS capped_reserves,
    median(program_expense_ratio) OVER (PARTITION BY tax_year) AS median_efficiency,
    median(capped_reserves) OVER (PARTITION BY tax_year) AS median_reserves,
    CASE WHEN reserve_months IS NOT NULL THEN if(program_expense_ratio >= median_efficiency, 'efficient', 'inefficient')
        || if(capped_reserves >= median_reserves, '_resourced', '_fragile') END AS quadrant,
    CASE WHEN resilience_score > 70 THEN 'Stable' WHEN resilience_score > 40 THEN 'Watch'
        WHEN resilience_score <= 40 THEN 'At Risk' END AS tier
FROM scored_master
WHERE program_svc_expenses > 0
