-- The box statistics of every group and metric of every box plot.
WITH plotted AS (
    SELECT 'label' AS plot, at_risk::VARCHAR AS group_name, metric, value FROM feature_values
    UNION ALL
    SELECT 'recipients', sector, metric, value FROM large_sector_values WHERE metric = 'gov_grant_share' AND value > 0
    UNION ALL
    SELECT 'scores', sector, metric, value FROM master_values WHERE metric = 'resilience_score'
    QUALIFY count(*) OVER (PARTITION BY sector) >= 1000
    UNION ALL
    SELECT 'peers', peer_group, metric, value FROM benchmark_values
    UNION ALL
    SELECT plot, group_name, metric,
        least(greatest(value, quantile_cont(value, 0.05) OVER w), quantile_cont(value, 0.95) OVER w)
    FROM large_sector_values UNPIVOT (group_name FOR plot IN (sector, size_category))
    WHERE value IS NOT NULL AND metric IN ('grant_dependency', 'reserve_months', 'surplus_margin',
        if(plot = 'sector', 'program_expense_ratio', 'debt_ratio'))
    WINDOW w AS (PARTITION BY plot, metric)
), fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3,
        greatest(q1 - 1.5 * (q3 - q1) - value, value - (q3 + 1.5 * (q3 - q1))) > 1e-9 AS is_outlier
    FROM plotted
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY plot, group_name, metric)
)
SELECT plot, group_name, metric, count(*) AS value_count, q1, median(value) AS median_value, q3,
    least(min(value) FILTER (NOT is_outlier), q1) AS whisker_low,
    greatest(max(value) FILTER (NOT is_outlier), q3) AS whisker_high,
    count(*) FILTER (is_outlier) AS outlier_count
FROM fenced
GROUP BY plot, group_name, metric, q1, q3
