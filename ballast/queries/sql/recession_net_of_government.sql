SELECT sector, count(*) AS row_count, sum(g.loss) AS gross_loss, sum(n.loss) AS netted_loss,
    count(*) FILTER (g.status SIMILAR TO '(At Risk|Critical).*') AS gross_danger_rows,
    count(*) FILTER (n.status SIMILAR TO '(At Risk|Critical).*') AS netted_danger_rows,
    count(*) FILTER (g.status <> n.status) AS changed_rows
FROM master_table JOIN shock_outcomes g USING (ein, tax_year) JOIN shock_outcomes n USING (ein, tax_year)
WHERE g.scenario = 'Combined Recession (-20%)' AND n.family = 'netted'
GROUP BY sector
