SELECT column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value < 0) AS negative_count,
    min(value) AS min_value, median(value) AS median_value, avg(value) AS mean_value, max(value) AS max_value
FROM latest_filings UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    total_revenue_cy, total_expenses_cy, contributions_grants_cy, total_assets_eoy, net_assets_eoy, employees))
WHERE tax_year BETWEEN 2018 AND 2024
GROUP BY column_name
