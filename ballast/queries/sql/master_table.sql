SELECT * EXCLUDE (code_sector, mission_sector, sector_source)
FROM clean_panel
JOIN financial_ratios USING (ein, tax_year)
JOIN growth_rates USING (ein, tax_year)
JOIN org_traits USING (ein, tax_year)
JOIN code_sectors USING (ein, tax_year)
JOIN sector_assignment USING (ein, tax_year)
