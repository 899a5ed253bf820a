SELECT DISTINCT scenario::BIGINT AS scenario_id, recovery_years,
    count(*) OVER (PARTITION BY scenario, recovery_years) AS row_count,
    count(*) OVER whole AS deficit_rows, count(*) FILTER (recovery_years IS NULL) OVER whole AS unrecovered_rows,
    avg(recovery_years) OVER whole AS mean_years, median(recovery_years::DOUBLE) OVER whole AS median_years
FROM shock_recoveries
WHERE family = 'custom' AND shocked_net < 0
WINDOW whole AS (PARTITION BY scenario)
QUALIFY recovery_years IS NOT NULL
