WITH unlimited AS (
    SELECT ein, tax_year,
        (total_revenue_cy - total_revenue_py) / abs(nullif(total_revenue_py, 0)) AS revenue_growth,
        (total_expenses_cy - total_expenses_py) / abs(nullif(total_expenses_py, 0)) AS expense_growth,
        (contributions_grants_cy - contributions_grants_py) / abs(nullif(contributions_grants_py, 0))
            AS contribution_growth,
        (net_assets_eoy - net_assets_boy) / abs(nullif(net_assets_boy, 0)) AS net_asset_growth
    FROM clean_panel
)
SELECT * REPLACE (
    if(abs(revenue_growth) > 5, 5 * sign(revenue_growth), revenue_growth) AS revenue_growth,
    if(abs(expense_growth) > 5, 5 * sign(expense_growth), expense_growth) AS expense_growth)
FROM unlimited
