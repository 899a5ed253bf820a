-- Each return's bin of grant dependency, and whether the grant shock leaves it critical.
WITH bins AS (
    SELECT no::INT AS dependency_bin, lo + (no - 1) * ((hi - lo) / 10) AS bin_low,
        if(no = 10, hi, lo + no * ((hi - lo) / 10)) AS bin_high
    FROM (SELECT min(grant_dependency) AS lo, max(grant_dependency) AS hi, unnest(range(1, 11)) AS no FROM master_table)
)
SELECT bins.*, reserve_months, months, status, (status LIKE 'Critical%')::INT AS is_critical
FROM master_table JOIN shock_outcomes USING (ein, tax_year) JOIN bins ON grant_dependency <= bin_high
WHERE scenario = 'Grant Shock (-30%)'
QUALIFY row_number() OVER (PARTITION BY ein, tax_year ORDER BY dependency_bin) = 1
