SELECT ein, tax_year, g.org_name, g.reserve_months, total_expenses_cy / 12 AS monthly_expenses,
    6 - greatest(g.reserve_months, 0) AS months_added, donation_to_stabilize,
    row_number() OVER cheapest AS funding_order, sum(donation_to_stabilize) OVER cheapest AS cumulative_donation
FROM hidden_gems g JOIN master_table USING (ein, tax_year)
WHERE donation_to_stabilize > 0
WINDOW cheapest AS (ORDER BY donation_to_stabilize, gem_rank)
