SELECT ein, tax_year, component, weight_pct, component_value, pctile, weight_pct * pctile AS points,
    CASE WHEN component_value >= good THEN 'good' WHEN component_value >= fair THEN 'fair'
        WHEN component_value < fair THEN 'poor' END AS grade
FROM hidden_gems JOIN impact_scores USING (ein, tax_year), LATERAL (VALUES
    ('program_expense_ratio', 25, program_expense_ratio, efficiency_pctile, 0.75, 0.60),
    ('revenue_growth', 20, revenue_growth, growth_pctile, 0.05, 0),
    ('program_leverage', 20, program_leverage, leverage_pctile, NULL, NULL),
    ('community_reach', 15, community_reach, reach_pctile, NULL, NULL),
    ('resilience_score', 20, resilience_score, sustainability_pctile, 70, 40)
) components(component, weight_pct, component_value, pctile, good, fair)
