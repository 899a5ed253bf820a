SELECT view_id,
    (row_number() OVER (PARTITION BY view_id ORDER BY resilience_score NULLS LAST, ein, m.tax_year))::INT AS list_rank,
    count(*) OVER (PARTITION BY view_id) AS match_count,
    ein, m.tax_year, org_name, m.state, m.sector, m.size_category, resilience_score, at_risk
FROM saved_views v JOIN scored_master m ON (v.sector IS NULL OR v.sector = m.sector)
    AND (v.size_category IS NULL OR v.size_category = m.size_category) AND (v.state IS NULL OR v.state = m.state)
WHERE page = 'explorer'
QUALIFY list_rank <= 500
