WITH figures AS (
    SELECT l.ein, l.tax_year,
        unnest(['total_revenue', 'contributions_grants', 'program_service_rev', 'total_expenses', 'net_revenue',
            'total_assets', 'total_liabilities', 'net_assets']) AS figure,
        unnest([l.total_revenue_py, l.contributions_grants_py, l.program_service_rev_py, l.total_expenses_py,
            l.net_revenue_py, l.total_assets_boy, l.total_liabilities_boy, l.net_assets_boy]) AS restated,
        unnest([e.total_revenue_cy, e.contributions_grants_cy, e.program_service_rev_cy, e.total_expenses_cy,
            e.net_revenue_cy, e.total_assets_eoy, e.total_liabilities_eoy, e.net_assets_eoy]) AS original
    FROM master_table l JOIN master_table e ON e.ein = l.ein AND e.tax_year = l.tax_year - 1
), returns AS (
    SELECT ein, tax_year, count(restated - original)::INT AS compared_figures,
        (count(*) FILTER (restated <> original))::INT AS differing_figures,
        first({'worst_figure': figure, 'restated_amount': restated, 'original_amount': original}
            ORDER BY abs(restated - original) DESC, figure) FILTER (restated <> original) AS worst
    FROM figures
    GROUP BY ein, tax_year
)
SELECT * EXCLUDE (worst), worst.* FROM returns
