WITH matches AS (
    SELECT lookup_id, m.* FROM org_lookups l JOIN scored_master m ON m.ein = l.ein
    UNION ALL
    SELECT lookup_id, m.* FROM org_lookups l JOIN scored_master m ON m.org_name = l.org_name AND l.ein IS NULL
)
SELECT lookup_id, count(ein) OVER (PARTITION BY lookup_id) AS match_count, ein, tax_year, org_name, city, state,
    sector, size_category, peer_group, peer_count, resilience_score, health_label
FROM (SELECT lookup_id FROM org_lookups) LEFT JOIN matches USING (lookup_id) LEFT JOIN peer_groups USING (ein, tax_year)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY tax_period_end DESC NULLS LAST, tax_year DESC, ein) = 1
