SELECT 'executive_kpis' AS table_name, count(*) AS row_count FROM executive_kpis
UNION ALL SELECT 'resilience_histogram', count(*) FROM resilience_histogram
UNION ALL SELECT 'state_scorecard', count(*) FROM state_scorecard
UNION ALL SELECT 'sector_scorecard', count(*) FROM sector_scorecard
UNION ALL SELECT 'org_snapshots', count(*) FROM org_snapshots
UNION ALL SELECT 'tier_counts', count(*) FROM tier_counts
UNION ALL SELECT 'explorer_watchlist', count(*) FROM explorer_watchlist
UNION ALL SELECT 'custom_shock_impact', count(*) FROM custom_shock_impact
UNION ALL SELECT 'gem_summary', count(*) FROM gem_summary
UNION ALL SELECT 'gem_finder', count(*) FROM gem_finder
UNION ALL SELECT 'brand_map_insights', count(*) FROM brand_map_insights
UNION ALL SELECT 'filter_options', count(*) FROM filter_options
