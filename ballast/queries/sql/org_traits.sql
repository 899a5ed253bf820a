SELECT ein, tax_year,
    CASE WHEN formation_yr > tax_year THEN 0 ELSE tax_year::BIGINT - formation_yr END AS org_age,
    CASE WHEN total_revenue_cy > 50e6 THEN '50M+' WHEN total_revenue_cy > 10e6 THEN '10M-50M'
        WHEN total_revenue_cy > 5e6 THEN '5M-10M' WHEN total_revenue_cy > 1e6 THEN '1M-5M'
        WHEN total_revenue_cy > 500e3 THEN '500K-1M' ELSE '<500K' END AS size_category,
    CASE WHEN employees > 0 THEN total_revenue_cy / employees END AS revenue_per_employee,
    ln(1 + total_revenue_cy) AS log_revenue,
    CASE WHEN total_assets_eoy < 0 THEN 0 ELSE ln(1 + total_assets_eoy) END AS log_assets
FROM clean_panel
