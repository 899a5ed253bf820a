WITH rates AS (
    SELECT dependency_bin, bin_low, bin_high, count(*) AS row_count, avg(is_critical) AS critical_rate
    FROM dependency_bins GROUP BY ALL
)
SELECT *, coalesce(dependency_bin = (SELECT min(dependency_bin) FROM rates WHERE critical_rate > 0.5), false)
    AS is_tipping_point
FROM rates
