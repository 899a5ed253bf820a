SELECT field_name, option_value,
    row_number() OVER (
        PARTITION BY field_name ORDER BY if(field_name = 'tax_year', option_value, '') DESC, option_value) AS list_rank
FROM (SELECT org_name, sector, size_category, state, tax_year::VARCHAR AS tax_year FROM master_table)
UNPIVOT (option_value FOR field_name IN (org_name, sector, size_category, state, tax_year))
GROUP BY field_name, option_value
