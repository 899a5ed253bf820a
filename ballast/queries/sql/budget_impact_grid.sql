WITH edges AS (
    SELECT 0::DOUBLE AS edge UNION ALL SELECT unnest([1, 2, 5]) * 10 ** range FROM range(20)
), bins AS (
    SELECT edge AS budget_low, lead(edge) OVER (ORDER BY edge) AS budget_high FROM edges
)
SELECT budget_low, if(i.impact_score >= 95, 95, 5 * floor(i.impact_score / 5))::INT AS impact_low, budget_high,
    count(*) AS row_count, count(gem_rank) AS gem_count
FROM master_table m JOIN impact_scores i USING (ein, tax_year) LEFT JOIN hidden_gems USING (ein, tax_year)
    JOIN bins ON m.total_revenue_cy >= budget_low AND m.total_revenue_cy < budget_high
GROUP BY ALL
