-- The outcomes of the standard and custom scenarios, with the years to recover found one year at a time.
WITH RECURSIVE projection AS (
    SELECT scenario, ein, tax_year, total_expenses_cy AS expenses, -shocked_net AS deficit,
        0 AS years, shocked_revenue AS revenue, 0::DOUBLE AS earned
    FROM shock_outcomes WHERE family IN ('standard', 'custom')
    UNION ALL
    SELECT scenario, ein, tax_year, expenses, deficit, years + 1, revenue * 1.05,
        earned + greatest(revenue * 1.05 - expenses, 0)
    FROM projection WHERE earned < deficit AND years < 19
)
SELECT o.*, years AS recovery_years
FROM shock_outcomes o LEFT JOIN (SELECT * FROM projection WHERE earned >= deficit) USING (scenario, ein, tax_year)
WHERE family IN ('standard', 'custom')
