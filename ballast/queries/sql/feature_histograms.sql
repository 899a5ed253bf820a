WITH charts AS (
    SELECT 'ratio' AS chart, 80 AS bins, unnest(['grant_dependency', 'program_expense_ratio', 'surplus_margin',
        'debt_ratio', 'fundraising_ratio', 'salary_ratio']) AS metric
    UNION ALL SELECT 'shape', 70, unnest(['grant_dependency', 'reserve_months', 'program_expense_ratio',
        'surplus_margin', 'debt_ratio', 'org_age'])
    UNION ALL SELECT 'label', 80, unnest(['surplus_margin', 'reserve_months', 'net_asset_growth', 'revenue_growth'])
), shown AS (
    SELECT chart, metric, bins, if(chart = 'ratio', value,
        least(greatest(value, quantile_cont(value, 0.01) OVER w), quantile_cont(value, 0.99) OVER w)) AS value
    FROM charts JOIN master_values USING (metric)
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY chart, metric)
), ranges AS (
    SELECT chart, metric, bins, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo, max(value) + margin AS hi, unnest(range(1, bins + 1))::INT AS bin_no
    FROM shown GROUP BY chart, metric, bins
), edges AS (
    SELECT chart, metric, bin_no, lo + (bin_no - 1) * ((hi - lo) / bins) AS bin_low,
        if(bin_no = bins, hi, lo + bin_no * ((hi - lo) / bins)) AS bin_high
    FROM ranges
)
SELECT edges.*, count(*) FILTER (value >= bin_low AND (value < bin_high OR bin_no = bins)) AS row_count
FROM edges JOIN shown USING (chart, metric)
GROUP BY ALL
