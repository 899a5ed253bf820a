WITH imputed AS (
    SELECT ein, tax_year, at_risk, metric, coalesce(value, median(value) OVER (PARTITION BY metric)) AS x
    FROM feature_values
), standardised AS (
    SELECT ein, tax_year, at_risk, metric,
        if(min(x) OVER w < max(x) OVER w, (x - avg(x) OVER w) / stddev_pop(x) OVER w, 0) AS z
    FROM imputed WINDOW w AS (PARTITION BY metric)
), indicators AS (
    SELECT ein, tax_year, 'ntee_' || ntee_group AS ntee_feature,
        CASE WHEN ntee_group IS NOT NULL THEN sqrt(count(*) OVER () / count(*) OVER (PARTITION BY ntee_group) - 1) END
            AS ntee_value
    FROM master_table
)
SELECT *
FROM (
    SELECT * FROM standardised PIVOT (first(z) FOR metric IN (
        'grant_dependency', 'program_revenue_share', 'investment_share', 'gov_grant_share', 'program_expense_ratio',
        'fundraising_ratio', 'salary_ratio', 'debt_ratio', 'asset_liability_ratio', 'expense_growth',
        'contribution_growth', 'org_age', 'employees', 'log_revenue', 'log_assets'))
) JOIN indicators USING (ein, tax_year)
