-- One row per return and numeric measure, nulls included.
SELECT *
FROM (
    SELECT ein, tax_year, sector, size_category, at_risk, total_revenue_cy, total_assets_eoy, employees,
        grant_dependency, program_revenue_share, investment_share, gov_grant_share, surplus_margin,
        program_expense_ratio, fundraising_ratio, salary_ratio, debt_ratio, reserve_months, asset_liability_ratio,
        revenue_growth, expense_growth, contribution_growth, net_asset_growth, org_age::DOUBLE AS org_age,
        revenue_per_employee, log_revenue, log_assets, resilience_score
    FROM scored_master
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ein, tax_year, sector, size_category, at_risk))))
