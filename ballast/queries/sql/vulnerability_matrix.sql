SELECT scenario, group_kind, group_name, count(*) AS row_count,
    avg((status LIKE 'Survives%')::INT) AS surviving_share, avg((status LIKE 'Stressed%')::INT) AS stressed_share,
    avg((status LIKE 'At Risk%')::INT) AS at_risk_share, avg((status LIKE 'Critical%')::INT) AS critical_share
FROM (SELECT * FROM stress_test_results JOIN peer_groups USING (ein, tax_year))
UNPIVOT (group_name FOR group_kind IN (sector, peer_group))
GROUP BY ALL
