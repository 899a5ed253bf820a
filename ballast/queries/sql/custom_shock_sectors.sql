SELECT scenario::BIGINT AS scenario_id, sector, count(*) AS row_count,
    avg((status LIKE 'Survives%')::INT) AS surviving_share, avg((status LIKE 'Stressed%')::INT) AS stressed_share,
    avg((status LIKE 'At Risk%')::INT) AS at_risk_share, avg((status LIKE 'Critical%')::INT) AS critical_share
FROM shock_outcomes JOIN master_table USING (ein, tax_year)
WHERE family = 'custom'
GROUP BY scenario, sector
