WITH early AS (
    SELECT DISTINCT ON (ein) * FROM scored_master WHERE tax_year <= 2021 ORDER BY ein, tax_year DESC
), late AS (
    SELECT DISTINCT ON (ein) * FROM scored_master WHERE tax_year >= 2022 ORDER BY ein, tax_year DESC
)
SELECT early.at_risk AS early_at_risk, count(*) AS org_count, avg(late.at_risk) AS late_at_risk_rate,
    count(early.resilience_score + late.resilience_score) AS scored_orgs,
    avg(early.resilience_score) FILTER (late.resilience_score NOT NULL) AS mean_early_score,
    avg(late.resilience_score) FILTER (early.resilience_score NOT NULL) AS mean_late_score,
    avg((late.resilience_score < early.resilience_score)::INT) AS worsened_share
FROM early JOIN late USING (ein)
GROUP BY early.at_risk
