-- The measures of the returns in sectors that have at least 500.
SELECT * FROM master_values QUALIFY count(*) OVER (PARTITION BY sector, metric) >= 500
