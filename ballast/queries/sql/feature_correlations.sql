WITH kept AS (SELECT * FROM feature_values QUALIFY count(value) OVER (PARTITION BY ein, tax_year) >= 7),
measured AS (
    SELECT a.metric AS feature_a, b.metric AS feature_b, count(a.value + b.value) AS pair_count,
        nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM kept a JOIN kept b USING (ein, tax_year)
    GROUP BY ALL
)
SELECT a.metric AS feature_a, b.metric AS feature_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM feature_names a JOIN feature_names b ON a.metric < b.metric
LEFT JOIN measured ON feature_a = a.metric AND feature_b = b.metric
