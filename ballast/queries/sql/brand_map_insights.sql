SELECT view_id, count(ein) AS row_count, count(*) FILTER (p.tier = 'Stable') AS stable_rows,
    count(*) FILTER (p.tier = 'Watch') AS watch_rows, count(*) FILTER (p.tier = 'At Risk') AS at_risk_rows,
    any_value(view_efficiency) AS median_efficiency, any_value(view_reserves) AS median_reserves,
    CASE WHEN row_count > 50
        THEN count(*) FILTER (program_expense_ratio >= view_efficiency AND capped_reserves < 3) END AS danger_rows,
    CASE WHEN row_count > 50
        THEN count(*) FILTER (program_expense_ratio < view_efficiency AND capped_reserves >= view_reserves)
        END AS underused_rows,
    CASE WHEN row_count > 50 THEN count(*) FILTER (capped_reserves < 0) END AS critical_rows
FROM saved_views LEFT JOIN map_view_points p USING (view_id)
WHERE page = 'map'
GROUP BY view_id
