SELECT ein, tax_year,
    coalesce(surplus_margin < -0.10, false) AS deep_deficit,
    coalesce(reserve_months < 1, false) AS thin_reserves,
    coalesce(net_asset_growth < -0.20, false) AS assets_eroding,
    coalesce(revenue_growth < -0.25, false) AS revenue_falling,
    (deep_deficit OR thin_reserves OR assets_eroding OR revenue_falling)::INT AS at_risk
FROM master_table
