SELECT code_sector, mission_sector, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY code_sector) AS sector_share, code_sector = mission_sector AS agrees
FROM code_sectors JOIN sector_assignment USING (ein, tax_year)
WHERE code_sector IS NOT NULL
GROUP BY code_sector, mission_sector
