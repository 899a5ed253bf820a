WITH checked AS (
    SELECT 'raw' AS stage, ein, tax_year, total_revenue_cy, total_expenses_cy, employees,
        total_revenue_cy > 0 AND greatest(abs(contributions_grants_cy), abs(program_service_rev_cy),
            abs(investment_income_cy), abs(government_grants_amt), abs(net_revenue_cy)) / total_revenue_cy > 2
        OR total_expenses_cy > 0
            AND greatest(abs(program_svc_expenses), abs(fundraising_exp_cy), abs(salaries_cy)) / total_expenses_cy > 2
        OR total_assets_eoy > 0 AND abs(total_liabilities_eoy) / total_assets_eoy > 2 AS out_of_bounds,
        regexp_full_match(upper(regexp_extract(ntee_cd, '[^\pZ\t-\r\x{85}]')), '[A-Z]') IS TRUE AS has_sector
    FROM finite_filings
    UNION ALL
    SELECT 'master', ein, tax_year, total_revenue_cy, total_expenses_cy, employees,
        greatest(abs(grant_dependency), abs(program_revenue_share), abs(investment_share), abs(gov_grant_share),
            abs(surplus_margin), abs(program_expense_ratio), abs(fundraising_ratio), abs(salary_ratio),
            abs(debt_ratio)) > 2,
        sector IS NOT NULL
    FROM master_table
), totals AS (
    SELECT stage, count(ein) AS checked_rows,
        count(ein) - count(DISTINCT (ein, tax_year)) FILTER (ein IS NOT NULL) AS unique_key,
        count(ein) FILTER (tax_year IS NULL OR tax_year NOT BETWEEN 2018 AND 2024) AS year_range,
        count(ein) FILTER (coalesce(total_revenue_cy, 0) <= 0) AS positive_revenue,
        count(ein) FILTER (coalesce(total_expenses_cy, 0) <= 0) AS positive_expenses,
        count(ein) FILTER (employees > 50000) AS employee_cap,
        count(ein) FILTER (out_of_bounds) AS ratio_bounds,
        count(ein) FILTER (NOT has_sector) AS sector_present
    FROM (VALUES ('raw'), ('master')) stages(stage) LEFT JOIN checked USING (stage)
    GROUP BY stage
)
SELECT stage, check_name, checked_rows, violations, violations = 0 AS passed
FROM totals UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (stage, checked_rows))))
