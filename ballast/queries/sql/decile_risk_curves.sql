SELECT metric AS feature, bin_no, bin_low, bin_high, (bin_low + bin_high) / 2 AS bin_mid, row_count, at_risk_rate
FROM quantile_bin_risk
WHERE metric <> 'gov_grant_share'
