SELECT sector,
    median(value) FILTER (size_category = '<500K') AS size_under_500k,
    median(value) FILTER (size_category = '500K-1M') AS size_500k_1m,
    median(value) FILTER (size_category = '1M-5M') AS size_1m_5m,
    median(value) FILTER (size_category = '5M-10M') AS size_5m_10m,
    median(value) FILTER (size_category = '10M-50M') AS size_10m_50m,
    median(value) FILTER (size_category = '50M+') AS size_over_50m
FROM large_sector_values
WHERE metric = 'reserve_months' AND value IS NOT NULL
GROUP BY sector
HAVING count(DISTINCT size_category) >= 3
