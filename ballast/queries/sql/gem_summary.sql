SELECT count(*) AS gem_count, count(*) FILTER (donation_to_stabilize > 0) AS needing_count,
    coalesce(median(donation_to_stabilize) FILTER (donation_to_stabilize > 0), 0) AS median_donation,
    quantile_cont(donation_to_stabilize, 0.95) AS p95_donation, avg(impact_score) AS mean_impact_score
FROM hidden_gems
