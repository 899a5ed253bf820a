SELECT view_id,
    (row_number() OVER (PARTITION BY view_id ORDER BY reserve_months NULLS LAST, ein, tax_year))::INT AS list_rank,
    count(*) OVER (PARTITION BY view_id) AS match_count, ein, tax_year, org_name, state, sector, size_category,
    total_revenue_cy, m.program_expense_ratio, reserve_months, surplus_margin, grant_dependency, tier
FROM map_view_points JOIN master_table m USING (ein, tax_year)
QUALIFY list_rank <= 400
