SELECT lookup_id, scenario, line_item, ein, tax_year, coalesce(amount, 0) AS amount_before,
    coalesce(amount_before * kept, shocked_revenue) AS amount_after, amount_before - amount_after AS amount_lost
FROM org_snapshots JOIN master_table USING (ein, tax_year) JOIN shock_outcomes USING (ein, tax_year), LATERAL (VALUES
    ('contributions_grants_cy', contributions_grants_cy, grants),
    ('government_grants_amt', government_grants_amt, government),
    ('program_service_rev_cy', program_service_rev_cy, programs),
    ('investment_income_cy', investment_income_cy, investments),
    ('other_revenue_cy', other_revenue_cy, 1),
    ('total_revenue_cy', total_revenue_cy, NULL)
) items(line_item, amount, kept)
WHERE family = 'standard'
