SELECT state, count(*) AS row_count, avg(resilience_score) AS mean_score, avg(at_risk) AS at_risk_rate,
    (row_number() OVER (ORDER BY count(*) DESC, state))::INT AS volume_rank
FROM scored_master
WHERE state IS NOT NULL
GROUP BY state
