SELECT metric, unnest([10, 50, 500, 800, 950, 990, 995]) AS per_mille, count(value) AS value_count,
    unnest(quantile_cont(value, [0.01, 0.05, 0.5, 0.8, 0.95, 0.99, 0.995])) AS quantile_value
FROM (SELECT metric FROM benchmark_names UNION ALL VALUES ('total_revenue_cy'), ('total_assets_eoy'))
LEFT JOIN master_values USING (metric)
GROUP BY metric
