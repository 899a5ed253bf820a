SELECT * EXCLUDE (version_count) REPLACE (
    coalesce(government_grants_amt, 0) AS government_grants_amt,
    CASE WHEN employees > 50000 THEN NULL WHEN employees < 0 THEN 0 ELSE employees END AS employees,
    CASE WHEN volunteers < 0 THEN 0 ELSE volunteers END AS volunteers)
FROM latest_filings
WHERE tax_year BETWEEN 2018 AND 2024 AND total_revenue_cy > 0 AND total_expenses_cy > 0
