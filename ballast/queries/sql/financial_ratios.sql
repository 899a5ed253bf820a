SELECT ein, tax_year,
    if(abs(grant_dependency) > 2, 2 * sign(grant_dependency), grant_dependency) AS grant_dependency,
    if(abs(program_revenue_share) > 2, 2 * sign(program_revenue_share), program_revenue_share) AS program_revenue_share,
    if(abs(investment_share) > 2, 2 * sign(investment_share), investment_share) AS investment_share,
    if(abs(gov_grant_share) > 2, 2 * sign(gov_grant_share), gov_grant_share) AS gov_grant_share,
    if(abs(surplus_margin) > 2, 2 * sign(surplus_margin), surplus_margin) AS surplus_margin,
    if(abs(program_expense_ratio) > 2, 2 * sign(program_expense_ratio), program_expense_ratio) AS program_expense_ratio,
    if(abs(fundraising_ratio) > 2, 2 * sign(fundraising_ratio), fundraising_ratio) AS fundraising_ratio,
    if(abs(salary_ratio) > 2, 2 * sign(salary_ratio), salary_ratio) AS salary_ratio,
    if(abs(debt_ratio) > 2, 2 * sign(debt_ratio), debt_ratio) AS debt_ratio,
    if(abs(reserve_months) > 120, 120 * sign(reserve_months), reserve_months) AS reserve_months,
    asset_liability_ratio
FROM unlimited_ratios
