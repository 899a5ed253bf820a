SELECT years_present, count(*) AS org_count, count(*) / (SELECT count(DISTINCT ein) FROM filings) AS org_share
FROM (SELECT count(DISTINCT tax_year) AS years_present FROM filings GROUP BY ein)
GROUP BY years_present
