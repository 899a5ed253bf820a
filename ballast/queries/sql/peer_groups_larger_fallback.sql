WITH choices AS (
    SELECT ein, tax_year, peer_group AS first_choice, sector || '_' || coalesce(state, 'nan') AS by_state,
        CASE WHEN NOT is_fallback THEN 'none'
            WHEN count(*) OVER (PARTITION BY is_fallback, by_state) > peer_count THEN 'size'
            ELSE 'state' END AS dropped_field
    FROM master_table JOIN peer_groups USING (ein, tax_year)
)
SELECT ein, tax_year, if(dropped_field = 'size', by_state, first_choice) AS peer_group, dropped_field,
    count(*) OVER (PARTITION BY peer_group) AS peer_count
FROM choices
