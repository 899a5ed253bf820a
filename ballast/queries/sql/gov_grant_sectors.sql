WITH ranked AS (
    SELECT sector, (row_number() OVER (ORDER BY median(value) DESC, sector))::INT AS sector_rank,
        median(value) AS sector_median
    FROM large_sector_values WHERE metric = 'gov_grant_share' GROUP BY sector
)
SELECT * EXCLUDE (plot, group_name, metric)
FROM ranked JOIN box_plots ON plot = 'recipients' AND group_name = sector
WHERE sector_rank <= 10
