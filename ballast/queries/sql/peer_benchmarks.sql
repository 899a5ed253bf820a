SELECT *
FROM (SELECT ein, tax_year, peer_group, metric, zscore, flag, pctile FROM benchmark_values)
PIVOT (first(zscore) AS zscore, first(flag) AS flag, first(pctile) AS pctile FOR metric IN (
    'program_expense_ratio', 'fundraising_ratio', 'surplus_margin', 'reserve_months', 'debt_ratio',
    'grant_dependency', 'program_revenue_share', 'revenue_growth', 'revenue_per_employee'))
