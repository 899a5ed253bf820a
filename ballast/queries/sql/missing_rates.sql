SELECT metric AS feature, count(*) - count(value) AS missing_rows, 100 * missing_rows / count(*) AS missing_pct,
    CASE WHEN missing_pct > 20 THEN 'high' WHEN missing_pct > 5 THEN 'medium' ELSE 'low' END AS band,
    (row_number() OVER (ORDER BY missing_rows DESC, metric))::INT AS missing_rank
FROM master_values
WHERE metric IN (SELECT metric FROM feature_values)
    OR metric IN ('reserve_months', 'surplus_margin', 'revenue_growth', 'net_asset_growth')
GROUP BY metric
HAVING count(value) < count(*)
