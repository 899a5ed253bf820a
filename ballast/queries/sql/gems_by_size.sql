WITH sized AS (
    SELECT *, list_position(['<500K', '500K-1M', '1M-5M', '5M-10M', '10M-50M', '50M+'], size_category) AS size_no
    FROM hidden_gems
), ends AS (
    SELECT DISTINCT size_category AS name, size_no FROM sized
)
SELECT view_id, low.name AS min_size, high.name AS max_size,
    row_number() OVER (each_list ORDER BY gem_rank) AS list_rank, count(*) OVER each_list AS match_count,
    ein, g.tax_year, org_name, g.state, g.sector, g.size_category, total_revenue_cy, impact_score, donation_to_stabilize
FROM saved_views v, ends low, ends high, sized g
WHERE page = 'gems' AND g.size_no BETWEEN low.size_no AND high.size_no
    AND (v.size_category IS NULL OR (v.size_category = low.name AND v.size_category = high.name))
    AND (v.sector IS NULL OR v.sector = g.sector) AND (v.state IS NULL OR v.state = g.state)
    AND donation_to_stabilize >= if(NOT isnan(min_donation), min_donation, 0)
    AND donation_to_stabilize <= if(NOT isnan(max_donation), max_donation, (SELECT p95_donation FROM gem_summary))
WINDOW each_list AS (PARTITION BY view_id, low.name, high.name)
