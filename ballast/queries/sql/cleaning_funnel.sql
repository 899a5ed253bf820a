WITH steps AS (
    SELECT 1 AS step_no, 'raw' AS step_name, count(*) AS row_count, count(DISTINCT ein) AS org_count FROM filings
    UNION ALL SELECT 2, 'latest', count(*), count(DISTINCT ein) FROM latest_filings
    UNION ALL SELECT 3, 'panel_years', count(*), count(DISTINCT ein) FROM latest_filings
        WHERE tax_year BETWEEN 2018 AND 2024
    UNION ALL SELECT 4, 'positive_revenue', count(*), count(DISTINCT ein) FROM latest_filings
        WHERE tax_year BETWEEN 2018 AND 2024 AND total_revenue_cy > 0
    UNION ALL SELECT 5, 'positive_expenses', count(*), count(DISTINCT ein) FROM clean_panel
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS dropped_rows FROM steps
