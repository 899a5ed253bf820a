SELECT sector, count(*) AS row_count, count(*) FILTER (at_risk = 1) AS at_risk_rows, avg(at_risk) AS at_risk_rate,
    overall_rate, at_risk_rate > overall_rate AS above_overall,
    (row_number() OVER (ORDER BY at_risk_rate DESC, sector))::INT AS risk_rank
FROM (SELECT sector, at_risk, avg(at_risk) OVER () AS overall_rate FROM scored_master)
GROUP BY sector, overall_rate
HAVING count(*) >= 500
