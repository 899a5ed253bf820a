WITH most_skewed AS (
    SELECT * FROM feature_shape
    WHERE skewness NOT NULL AND feature NOT IN ('reserve_months', 'surplus_margin')
    ORDER BY abs(skewness) DESC, feature LIMIT 1
)
SELECT avg(at_risk) AS at_risk_rate, sum(1 - at_risk) / nullif(sum(at_risk), 0) AS class_ratio,
    (SELECT feature FROM feature_effect_sizes WHERE effect_rank = 1) AS top_feature,
    (SELECT max(cohens_d) FROM feature_effect_sizes) AS top_effect_size,
    (SELECT feature FROM most_skewed) AS most_skewed_feature,
    (SELECT skewness FROM most_skewed) AS skewness
FROM risk_labels
