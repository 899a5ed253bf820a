SELECT count(*) AS row_count, count(DISTINCT state) AS state_count, avg(at_risk) AS at_risk_rate,
    avg((health_label = 'Strong')::INT) AS strong_share, avg(resilience_score) AS mean_score,
    median(reserve_months) AS median_reserve_months,
    CASE WHEN at_risk_rate > 0.2 THEN round_even(count(*) / sum(at_risk), 0)::INT END AS one_in_n
FROM scored_master
