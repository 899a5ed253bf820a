SELECT sector, count(*) AS row_count, count(*) FILTER (sector_source = 'code') AS coded_rows,
    count(*) FILTER (sector_source = 'mission') AS mission_rows, mission_rows / row_count AS mission_share,
    count(*) / sum(count(*)) OVER () AS panel_share
FROM sector_assignment
GROUP BY sector
