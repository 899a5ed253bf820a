WITH centred AS (
    SELECT metric, value, value - avg(value) OVER (PARTITION BY metric) AS d
    FROM (SELECT metric FROM feature_names UNION ALL VALUES ('reserve_months'), ('surplus_margin'))
    LEFT JOIN master_values USING (metric)
), moments AS (
    SELECT metric, count(d) AS n, min(value) = max(value) AS is_constant, avg(d ^ 2) AS m2, avg(d ^ 3) AS m3,
        avg(d ^ 4) AS m4
    FROM centred GROUP BY metric
)
SELECT metric AS feature, n AS value_count,
    CASE WHEN n >= 3 THEN if(is_constant, 0, m3 / m2 ^ 1.5 * sqrt(n * (n - 1)) / (n - 2)) END AS skewness,
    CASE WHEN n >= 4 THEN if(is_constant, 0, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / m2 ^ 2 - 3) + 6))
        END AS excess_kurtosis
FROM moments
