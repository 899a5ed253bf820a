SELECT release_file, tax_year, count(*) AS row_count, count(ntee_cd) AS coded_rows,
    (sum(count(*)) OVER (PARTITION BY release_file))::BIGINT AS file_rows,
    sum(count(ntee_cd)) OVER (PARTITION BY release_file) / file_rows AS file_coded_rate
FROM filings
GROUP BY release_file, tax_year
