-- The numeric inputs of the model.
SELECT unnest(['grant_dependency', 'program_revenue_share', 'investment_share', 'gov_grant_share',
    'program_expense_ratio', 'fundraising_ratio', 'salary_ratio', 'debt_ratio', 'asset_liability_ratio',
    'expense_growth', 'contribution_growth', 'org_age', 'employees', 'log_revenue', 'log_assets']) AS metric
