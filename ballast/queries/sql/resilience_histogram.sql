SELECT if(resilience_score = 100, 98, floor(resilience_score / 2) * 2)::INT AS bin_low,
    CASE WHEN resilience_score = 0 THEN NULL WHEN resilience_score <= 40 THEN 'At Risk (0-40)'
        WHEN resilience_score <= 70 THEN 'Moderate (40-70)' ELSE 'Strong (70-100)' END AS health_tier,
    count(*) AS row_count
FROM resilience_scores
WHERE resilience_score IS NOT NULL
GROUP BY ALL
