WITH choices AS (
    SELECT sector, size_category, state, count(*) AS choice_rows, peer_group, is_fallback, peer_count
    FROM master_table JOIN peer_groups USING (ein, tax_year)
    GROUP BY ALL
), flags AS (
    SELECT peer_group, metric, count(*) FILTER (flag = 'Above Peer Norm') AS above_rows,
        count(*) FILTER (flag = 'Below Peer Norm') AS below_rows
    FROM benchmark_values
    GROUP BY ALL
), boxes AS (
    SELECT group_name AS peer_group, * FROM box_plots WHERE plot = 'peers'
)
SELECT sector, size_category, state, metric, choice_rows, peer_group, is_fallback, peer_count,
    coalesce(value_count, 0) AS value_count, q1, median_value, q3, whisker_low, whisker_high,
    coalesce(outlier_count, 0) AS outlier_count, above_rows, below_rows
FROM choices JOIN flags USING (peer_group) LEFT JOIN boxes USING (peer_group, metric)
