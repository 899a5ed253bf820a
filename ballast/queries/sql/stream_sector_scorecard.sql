SELECT sector, tax_year, count(*) AS row_count, count(*) FILTER (at_risk = 1) AS at_risk_rows,
    avg(at_risk) AS at_risk_rate, avg(resilience_score) AS mean_score
FROM scored_master
GROUP BY ALL
