SELECT metric, threshold::DOUBLE AS threshold, count(value) AS value_count,
    count(*) FILTER (value <= threshold) AS at_or_below_rows, count(*) FILTER (value = threshold) AS on_threshold_rows,
    avg((value <= threshold)::INT) AS at_or_below_share
FROM (VALUES ('surplus_margin', -0.10), ('reserve_months', 1), ('net_asset_growth', -0.20), ('revenue_growth', -0.25))
    thresholds(metric, threshold)
LEFT JOIN master_values USING (metric)
GROUP BY ALL
