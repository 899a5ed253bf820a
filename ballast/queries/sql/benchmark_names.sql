-- The metrics on which returns are compared with their peers.
SELECT unnest(['program_expense_ratio', 'fundraising_ratio', 'surplus_margin', 'reserve_months', 'debt_ratio',
    'grant_dependency', 'program_revenue_share', 'revenue_growth', 'revenue_per_employee']) AS metric
