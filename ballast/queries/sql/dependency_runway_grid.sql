SELECT dependency_bin, bin_low, bin_high, (3 * ceil(months / 3))::INT AS runway_months, status, count(*) AS row_count
FROM dependency_bins
GROUP BY ALL
