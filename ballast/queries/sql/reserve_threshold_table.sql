SELECT threshold_months,
    count(*) FILTER (reserve_months < threshold_months) AS below_rows,
    count(*) FILTER (reserve_months >= threshold_months) AS other_rows,
    avg(at_risk) FILTER (reserve_months < threshold_months) AS below_rate,
    avg(at_risk) FILTER (reserve_months >= threshold_months) AS other_rate,
    below_rate / nullif(other_rate, 0) AS risk_ratio
FROM (VALUES (1), (3), (6), (12)) thresholds(threshold_months) LEFT JOIN scored_master ON reserve_months IS NOT NULL
GROUP BY threshold_months
