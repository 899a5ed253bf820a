WITH records AS (
    SELECT file_name, map(list(name), list(text)) AS t, map(list(name), list(amount)) AS a,
        map(list(name), list(whole)) AS w, map(list(name), list(day)) AS d
    FROM release_cells
    WHERE file_name GLOB '*990*.csv' AND record_no > 0 AND NOT is_empty AND width <= header_width
    GROUP BY file_name, record_no
)
SELECT t['ein'] AS ein, t['orgname'] AS org_name, t['state'] AS state, t['city'] AS city, t['zip'] AS zip,
    w['taxyear'] AS tax_year, d['taxperiodend'] AS tax_period_end, t['formtype'] AS form_type,
    w['formationyr'] AS formation_yr, t['mission'] AS mission, t['nteecd'] AS ntee_cd,
    a['employees'] AS employees, a['volunteers'] AS volunteers, a['grossreceipts'] AS gross_receipts,
    a['totalrevenuecy'] AS total_revenue_cy, a['totalrevenuepy'] AS total_revenue_py,
    a['contributionsgrantscy'] AS contributions_grants_cy, a['contributionsgrantspy'] AS contributions_grants_py,
    a['programservicerevcy'] AS program_service_rev_cy, a['programservicerevpy'] AS program_service_rev_py,
    a['investmentincomecy'] AS investment_income_cy, a['otherrevenuecy'] AS other_revenue_cy,
    a['governmentgrantsamt'] AS government_grants_amt,
    a['totalexpensescy'] AS total_expenses_cy, a['totalexpensespy'] AS total_expenses_py,
    a['salariescy'] AS salaries_cy, a['fundraisingexpcy'] AS fundraising_exp_cy,
    a['programsvcexpenses'] AS program_svc_expenses,
    a['netrevenuecy'] AS net_revenue_cy, a['netrevenuepy'] AS net_revenue_py,
    a['totalassetseoy'] AS total_assets_eoy, a['totalassetsboy'] AS total_assets_boy,
    a['totalliabilitieseoy'] AS total_liabilities_eoy, a['totalliabilitiesboy'] AS total_liabilities_boy,
    a['netassetseoy'] AS net_assets_eoy, a['netassetsboy'] AS net_assets_boy,
    t['sourcefile'] AS source_file, file_name AS release_file
FROM records
