WITH kept AS (
    SELECT 'revenue' AS series, total_revenue_cy AS value FROM master_table
    QUALIFY value < quantile_cont(value, 0.995) OVER ()
    UNION ALL
    SELECT 'assets', total_assets_eoy AS value FROM master_table
    QUALIFY value BETWEEN 0 AND quantile_cont(value, 0.995) OVER ()
), amounts AS (
    SELECT * FROM kept UNION ALL SELECT 'log_' || series, ln(1 + value) FROM kept
), ranges AS (
    SELECT series, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo, max(value) + margin AS hi,
        unnest(range(1, 81))::INT AS bin_no
    FROM amounts GROUP BY series
), bins AS (
    SELECT series, bin_no, lo + (bin_no - 1) * ((hi - lo) / 80) AS bin_low,
        if(bin_no = 80, hi, lo + bin_no * ((hi - lo) / 80)) AS bin_high
    FROM ranges
)
SELECT bins.*, count(*) FILTER (value >= bin_low AND (value < bin_high OR bin_no = 80)) AS row_count
FROM bins JOIN amounts USING (series)
GROUP BY ALL
