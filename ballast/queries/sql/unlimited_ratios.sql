-- The financial ratios before outliers are held at their limits.
SELECT ein, tax_year,
    contributions_grants_cy / total_revenue_cy AS grant_dependency,
    program_service_rev_cy / total_revenue_cy AS program_revenue_share,
    investment_income_cy / total_revenue_cy AS investment_share,
    government_grants_amt / total_revenue_cy AS gov_grant_share,
    net_revenue_cy / total_revenue_cy AS surplus_margin,
    program_svc_expenses / total_expenses_cy AS program_expense_ratio,
    fundraising_exp_cy / total_expenses_cy AS fundraising_ratio,
    salaries_cy / total_expenses_cy AS salary_ratio,
    CASE WHEN total_assets_eoy > 0 THEN total_liabilities_eoy / total_assets_eoy END AS debt_ratio,
    net_assets_eoy / (total_expenses_cy / 12) AS reserve_months,
    CASE WHEN total_liabilities_eoy > 0 THEN total_assets_eoy / total_liabilities_eoy END AS asset_liability_ratio
FROM clean_panel
