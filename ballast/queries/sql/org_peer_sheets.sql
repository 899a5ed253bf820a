WITH fenced AS (
    SELECT peer_group, metric, value, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3,
        greatest(q1 - 1.5 * (q3 - q1) - value, value - (q3 + 1.5 * (q3 - q1))) > 1e-9 AS is_outlier
    FROM benchmark_values
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY peer_group, metric)
), boxes AS (
    SELECT peer_group, metric, count(*) AS value_count, q1, median(value) AS median_value, q3,
        least(min(value) FILTER (NOT is_outlier), q1) AS whisker_low,
        greatest(max(value) FILTER (NOT is_outlier), q3) AS whisker_high, count(*) FILTER (is_outlier) AS outlier_count
    FROM fenced
    GROUP BY peer_group, metric, q1, q3
)
SELECT lookup_id, ein, tax_year, peer_group, metric, value AS metric_value, zscore, flag, pctile,
    boxes.* EXCLUDE (peer_group, metric)
FROM org_snapshots JOIN benchmark_values USING (ein, tax_year, peer_group) LEFT JOIN boxes USING (peer_group, metric)
