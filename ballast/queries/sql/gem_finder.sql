SELECT view_id, (row_number() OVER (PARTITION BY view_id ORDER BY gem_rank))::INT AS list_rank,
    count(*) OVER (PARTITION BY view_id) AS match_count, list_rank <= 6 AS is_featured,
    ein, g.tax_year, org_name, g.state, g.sector, total_revenue_cy, impact_score, resilience_score,
        donation_to_stabilize
FROM saved_views v JOIN hidden_gems g
    ON (v.sector IS NULL OR v.sector = g.sector) AND (v.state IS NULL OR v.state = g.state)
WHERE page = 'gems'
    AND donation_to_stabilize >= if(NOT isnan(min_donation), min_donation, 0)
    AND donation_to_stabilize <= if(NOT isnan(max_donation), max_donation, (SELECT p95_donation FROM gem_summary))
QUALIFY list_rank <= 300
