SELECT count(*) AS row_count, count(DISTINCT ein) AS org_count, count(DISTINCT sector) AS sector_count,
    count(DISTINCT state) AS state_count, array_to_string(list_sort(list(DISTINCT tax_year)), ',') AS tax_years,
    avg(at_risk) AS at_risk_rate
FROM scored_master
