-- Every return under every scenario.
SELECT scenarios.*, ein, tax_year, total_expenses_cy,
    coalesce(contributions_grants_cy - contributions_grants_cy * grants, 0)
        + coalesce(program_service_rev_cy - program_service_rev_cy * programs, 0)
        + coalesce(investment_income_cy - investment_income_cy * investments, 0)
        + coalesce(government_grants_amt - government_grants_amt * government, 0) AS loss,
    total_revenue_cy - loss AS shocked_revenue,
    (total_revenue_cy - shocked_revenue) / total_revenue_cy AS lost_fraction,
    shocked_revenue - total_expenses_cy AS shocked_net,
    CASE WHEN shocked_net >= 0 THEN 120
        WHEN net_assets_eoy IS NOT NULL THEN least(greatest(net_assets_eoy / (-shocked_net / 12), 0), 120)
        END AS months,
    CASE WHEN shocked_net >= 0 THEN 'Survives (Surplus)' WHEN months > 12 THEN 'Stressed (>12mo reserves)'
        WHEN months > 3 THEN 'At Risk (3-12mo reserves)' ELSE 'Critical (<3mo reserves)' END AS status
FROM scenario_families scenarios JOIN master_table ON true
