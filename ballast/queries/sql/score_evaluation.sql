WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY period_name ORDER BY resilience_score DESC)
        + (count(*) OVER (PARTITION BY period_name, resilience_score) - 1) / 2 AS mean_rank
    FROM (SELECT at_risk, resilience_score, unnest([tax_year::VARCHAR, 'all']) AS period_name FROM scored_master)
    WHERE resilience_score IS NOT NULL
)
SELECT period_name, count(*) AS row_count,
    count(*) FILTER (resilience_score < 40 AND at_risk = 1) AS tp,
    count(*) FILTER (resilience_score < 40 AND at_risk = 0) AS fp,
    count(*) FILTER (resilience_score >= 40 AND at_risk = 1) AS fn,
    count(*) FILTER (resilience_score >= 40 AND at_risk = 0) AS tn,
    (sum(mean_rank * at_risk) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc,
    if(tp = 0, 0, tp / (tp + fp)) AS risk_precision, if(tp = 0, 0, tp / (tp + fn)) AS risk_recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS risk_f1, (tp + tn) / row_count AS accuracy
FROM ranked
GROUP BY period_name
