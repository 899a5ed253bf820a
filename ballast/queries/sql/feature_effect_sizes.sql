SELECT metric AS feature,
    avg(value) FILTER (at_risk = 0) AS mean_stable, avg(value) FILTER (at_risk = 1) AS mean_at_risk,
    sqrt((var_samp(value) FILTER (at_risk = 0) + var_samp(value) FILTER (at_risk = 1)) / 2) AS pooled_sd,
    if(pooled_sd > 0, abs(mean_at_risk - mean_stable) / pooled_sd, 0) AS cohens_d,
    (row_number() OVER (ORDER BY cohens_d DESC, metric))::INT AS effect_rank
FROM feature_values
GROUP BY metric
