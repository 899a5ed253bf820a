-- One row per field of every delivered record, with the header's name for it and its typed readings.
WITH fields AS (
    SELECT file_name, record_no, record_text = '' AS is_empty,
        regexp_extract_all(
            CASE WHEN record_no = 0 THEN ltrim(record_text, chr(65279)) ELSE record_text END || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1) AS quoted
    FROM inbox_records
), cells AS (
    SELECT file_name, record_no, is_empty, len(quoted) AS width, position,
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS cell
    FROM (SELECT *, unnest(quoted) AS cell, generate_subscripts(quoted, 1) AS position FROM fields)
), named AS (
    SELECT c.*, replace(lower(h.cell), '_', '') AS name,
        max(h.width) OVER (PARTITION BY c.file_name) AS header_width
    FROM cells c LEFT JOIN cells h ON h.record_no = 0 AND h.file_name = c.file_name AND h.position = c.position
)
SELECT *,
    CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN cell END AS text,
    CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(cell
        AS DOUBLE))
        THEN try_cast(cell AS DOUBLE) END AS amount,
    CASE WHEN amount = floor(amount) THEN try_cast(amount AS INT) END AS whole,
    CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' THEN try_cast(cell AS DATE) END AS day
FROM named
