SELECT a.scenario, b.status AS status_before, a.status AS status_after, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.scenario, b.status) AS origin_share
FROM shock_outcomes b JOIN shock_outcomes a USING (ein, tax_year)
WHERE b.family = 'none' AND a.family = 'standard'
GROUP BY a.scenario, b.status, a.status
