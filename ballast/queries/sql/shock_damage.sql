-- The statuses and lost revenue of the whole panel under each scenario.
SELECT family, scenario, count(ein) AS row_count,
    count(*) FILTER (status LIKE 'Survives%') AS surviving_rows,
    count(*) FILTER (status LIKE 'Stressed%') AS stressed_rows,
    count(*) FILTER (status LIKE 'At Risk%') AS at_risk_rows,
    count(*) FILTER (status LIKE 'Critical%') AS critical_rows,
    (at_risk_rows + critical_rows) / nullif(row_count, 0) AS danger_share,
    avg(lost_fraction) AS mean_revenue_lost, avg((lost_fraction > 0)::INT) AS exposed_share
FROM scenario_families LEFT JOIN shock_outcomes USING (family, scenario)
GROUP BY family, scenario
