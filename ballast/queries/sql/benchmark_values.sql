-- One row per return and benchmark metric, with its standing among the return's peers.
SELECT *,
    median(value) OVER peers AS peer_median,
    CASE WHEN min(value) OVER peers < max(value) OVER peers
        THEN (value - avg(value) OVER peers) / stddev_samp(value) OVER peers END AS zscore,
    CASE WHEN zscore - 1.5 > 1e-9 THEN 'Above Peer Norm' WHEN zscore + 1.5 < -1e-9 THEN 'Below Peer Norm'
        ELSE 'Within Norm' END AS flag,
    count(*) OVER (PARTITION BY peer_group, metric, value) AS equals,
    CASE WHEN value IS NOT NULL
        THEN (rank() OVER (peers ORDER BY value NULLS LAST) + (equals - 1) / 2) / count(value) OVER peers END AS pctile
FROM master_values JOIN benchmark_names USING (metric) JOIN peer_groups USING (ein, tax_year)
WINDOW peers AS (PARTITION BY peer_group, metric)
