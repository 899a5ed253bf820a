WITH sectors AS (
    SELECT sector, count(*) AS row_count, avg(resilience_score) AS mean_score, avg(at_risk) AS at_risk_rate,
        median(reserve_months) AS median_reserve_months
    FROM scored_master GROUP BY sector
)
SELECT *,
    sector IN (SELECT sector FROM sectors WHERE mean_score NOT NULL ORDER BY mean_score DESC, sector LIMIT 1)
        AS is_strongest,
    sector IN (SELECT sector FROM sectors WHERE mean_score NOT NULL ORDER BY mean_score, sector LIMIT 1) AS is_weakest
FROM sectors
