-- Raw returns with NaN and infinite amounts as null.
SELECT ein, org_name, state, city, zip, tax_year, tax_period_end, form_type, formation_yr, mission, ntee_cd,
    list_filter(
        [COLUMNS('^(employees|volunteers|gross_receipts|program_svc_expenses|.*_amt|.*_[cp]y|.*_[eb]oy)$')],
        lambda amount: isfinite(amount))[1] AS "\1",
    source_file, release_file
FROM filings
