WITH assigned AS (
    SELECT ein, tax_year, sector || '_' || size_category AS short_name,
        short_name || '_' || coalesce(state, 'nan') AS full_name,
        count(*) OVER (PARTITION BY full_name) < 5 AS is_fallback
    FROM master_table
)
SELECT ein, tax_year, if(is_fallback, short_name, full_name) AS peer_group, is_fallback,
    count(*) OVER (PARTITION BY peer_group) AS peer_count
FROM assigned
