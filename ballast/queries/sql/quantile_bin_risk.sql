-- The share at risk by decile of six measures, and by quintile of the share of government grants.
WITH measured AS (
    SELECT metric, 10 AS bins, value, at_risk FROM master_values
    WHERE value IS NOT NULL
        AND metric IN ('reserve_months', 'grant_dependency', 'surplus_margin', 'debt_ratio', 'org_age', 'log_revenue')
    UNION ALL
    SELECT metric, 5, value, at_risk FROM large_sector_values WHERE metric = 'gov_grant_share' AND value > 0
), edges AS (
    SELECT DISTINCT metric, sorted[steps // bins + 1]
        + coalesce(sorted[steps // bins + 2] - sorted[steps // bins + 1], 0) * (steps % bins / bins) AS edge
    FROM (SELECT metric, bins, list_sort(list(value)) AS sorted, (count(*) - 1) * unnest(range(bins + 1)) AS steps
        FROM measured GROUP BY metric, bins)
), intervals AS (
    SELECT metric, (row_number() OVER w)::INT AS bin_no, edge AS bin_low, coalesce(lead(edge) OVER w, edge) AS bin_high
    FROM edges WINDOW w AS (PARTITION BY metric ORDER BY edge)
)
SELECT intervals.*, count(*) AS row_count, avg(at_risk) AS at_risk_rate
FROM intervals JOIN measured USING (metric)
WHERE value BETWEEN bin_low AND bin_high AND (value > bin_low OR bin_no = 1)
GROUP BY ALL
