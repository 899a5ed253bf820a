SELECT ein, tax_year, metric, value AS metric_value, peer_median,
    CASE WHEN metric NOT IN ('fundraising_ratio', 'debt_ratio') THEN value / greatest(abs(peer_median), 0.001)
        WHEN value IS NULL THEN 0
        WHEN abs(peer_median) < 0.001 AND abs(value) < 0.001 THEN 1
        WHEN abs(peer_median) < 0.001 THEN 0
        ELSE greatest(0, 2 - value / abs(peer_median)) END AS spoke,
    if(metric IN ('fundraising_ratio', 'debt_ratio'), value <= peer_median, value >= peer_median) AS is_better,
    1 - pctile AS top_share
FROM benchmark_values
WHERE metric IN ('program_expense_ratio', 'surplus_margin', 'reserve_months', 'fundraising_ratio', 'debt_ratio')
