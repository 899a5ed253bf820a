WITH recoveries AS (
    SELECT scenario, avg(recovery_years) AS mean_recovery_years, median(recovery_years::DOUBLE) AS median_recovery_years
    FROM shock_recoveries
    WHERE family = 'custom' AND recovery_years > 0
    GROUP BY scenario
)
SELECT scenario::BIGINT AS scenario_id, * EXCLUDE (family, scenario)
FROM shock_damage LEFT JOIN recoveries USING (scenario)
WHERE family = 'custom'
