SELECT * EXCLUDE (metric) FROM quantile_bin_risk WHERE metric = 'gov_grant_share'
