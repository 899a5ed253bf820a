-- The points that each saved map view shows, with the medians of that view.
SELECT view_id, ein, p.tax_year, p.tier, p.program_expense_ratio, capped_reserves,
    median(p.program_expense_ratio) OVER (PARTITION BY view_id) AS view_efficiency,
    median(capped_reserves) OVER (PARTITION BY view_id) AS view_reserves
FROM brand_map_points p JOIN master_table m USING (ein, tax_year)
JOIN saved_views v ON p.tax_year = coalesce(v.tax_year, (SELECT max(tax_year) FROM brand_map_points))
WHERE page = 'map' AND (v.sector IS NULL OR v.sector = m.sector) AND (v.state IS NULL OR v.state = m.state)
    AND (v.size_category IS NULL OR v.size_category = m.size_category) AND (v.tier IS NULL OR v.tier = p.tier)
