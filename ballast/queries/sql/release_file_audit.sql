WITH expected AS (
    SELECT replace(column_name, '_', '') AS name, column_type
    FROM (DESCRIBE SELECT * EXCLUDE (release_file) FROM filings)
), cells AS (
    SELECT *, record_no > 0 AND position = 1 AS starts_record,
        record_no > 0 AND NOT is_empty AND width <= header_width AS is_accepted
    FROM release_cells LEFT JOIN expected USING (name)
)
SELECT file_name, file_name GLOB '*990*.csv' AS matches_pattern,
    37 - count(column_type) FILTER (record_no = 0) AS missing_columns,
    count(*) FILTER (record_no = 0 AND column_type IS NULL) AS unknown_columns,
    count(*) FILTER (starts_record) AS record_count,
    count(*) FILTER (starts_record AND is_empty) AS empty_records,
    count(*) FILTER (starts_record AND width > header_width) AS rejected_records,
    count(*) FILTER (starts_record AND is_accepted) AS accepted_records,
    count(*) FILTER (starts_record AND is_accepted AND width < header_width) AS short_records,
    count(text) FILTER (is_accepted AND CASE column_type
        WHEN 'DOUBLE' THEN amount IS NULL WHEN 'INTEGER' THEN whole IS NULL WHEN 'DATE' THEN day IS NULL END)
            AS bad_cells
FROM cells
GROUP BY file_name
