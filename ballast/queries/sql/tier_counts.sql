WITH tiers AS (
    SELECT if(resilience_score IS NULL, 'Unrated', health_label) AS explorer, health_label AS badge,
        CASE WHEN resilience_score IS NULL THEN 'Unrated' WHEN resilience_score > 70 THEN 'Stable'
            WHEN resilience_score > 40 THEN 'Watch' ELSE 'At Risk' END AS "map",
        CASE WHEN reserve_months >= 6 AND surplus_margin >= 0 THEN 'Stable'
            WHEN reserve_months >= 3 OR surplus_margin >= -0.05 THEN 'Watch' ELSE 'At Risk' END AS scoreless
    FROM scored_master
)
SELECT tier_rule, tier, count(*) AS row_count, count(*) / (SELECT count(*) FROM tiers) AS row_share
FROM tiers UNPIVOT (tier FOR tier_rule IN (explorer, badge, "map", scoreless))
GROUP BY tier_rule, tier
