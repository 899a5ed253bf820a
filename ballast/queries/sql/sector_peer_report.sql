SELECT count(*) AS sector_count,
    first(sector ORDER BY at_risk_rate DESC, sector) AS riskiest_sector, max(at_risk_rate) AS highest_rate,
    first(sector ORDER BY at_risk_rate, sector) AS safest_sector, min(at_risk_rate) AS lowest_rate
FROM sector_risk_rates
