SELECT *, count(*) OVER (PARTITION BY ein, tax_year) AS version_count
FROM finite_filings
QUALIFY row_number() OVER (
    PARTITION BY ein, tax_year
    ORDER BY tax_period_end DESC NULLS LAST, source_file DESC NULLS LAST, release_file DESC) = 1
