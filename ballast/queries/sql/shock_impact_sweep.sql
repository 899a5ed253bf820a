SELECT split_part(scenario, ' ', 1) AS shock_kind, split_part(scenario, ' ', 2)::INT AS drop_pct,
    * EXCLUDE (family, scenario)
FROM shock_damage
WHERE family = 'sweep'
