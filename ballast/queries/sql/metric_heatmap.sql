WITH medians AS (
    SELECT group_kind, group_name, metric, count(*) AS value_count, median(value) AS median_value
    FROM benchmark_values UNPIVOT (group_name FOR group_kind IN (sector, size_category, peer_group))
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY group_kind, metric ORDER BY median_value DESC, group_name) = 1 AS is_highest,
    rank() OVER (PARTITION BY group_kind, metric ORDER BY median_value, group_name) = 1 AS is_lowest
FROM medians
