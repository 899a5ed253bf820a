SELECT DISTINCT scenario, recovery_years, count(*) OVER (PARTITION BY scenario, recovery_years) AS row_count,
    avg(recovery_years) OVER (PARTITION BY scenario) AS mean_years,
    median(recovery_years::DOUBLE) OVER (PARTITION BY scenario) AS median_years
FROM stress_test_results
WHERE recovery_years > 0
