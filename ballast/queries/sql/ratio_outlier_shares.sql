SELECT metric, count(value) AS value_count,
    count(*) FILTER (value < -2) AS below_rows, count(*) FILTER (value > 2) AS above_rows,
    (below_rows + above_rows) / nullif(count(ein), 0) AS outside_share, min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest(['grant_dependency', 'program_expense_ratio', 'surplus_margin', 'debt_ratio', 'fundraising_ratio',
    'salary_ratio']) AS metric)
LEFT JOIN (
    SELECT * FROM unlimited_ratios UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (ein, tax_year))))
) USING (metric)
GROUP BY metric
