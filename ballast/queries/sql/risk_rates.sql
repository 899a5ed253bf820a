SELECT group_kind, group_name, count(*) AS row_count, count(*) FILTER (at_risk = 1) AS at_risk_rows,
    avg(at_risk) AS at_risk_rate, (row_count - at_risk_rows) / nullif(at_risk_rows, 0) AS class_ratio
FROM (SELECT at_risk, tax_year::VARCHAR AS tax_year, size_category, 'all' AS "all" FROM scored_master)
UNPIVOT (group_name FOR group_kind IN (tax_year, size_category, "all"))
GROUP BY group_kind, group_name
