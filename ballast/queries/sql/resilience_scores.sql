SELECT ein, tax_year,
    if(reserve_months IS NULL, NULL, least(greatest(reserve_months / 12, 0), 1) * 30) AS reserve_points,
    if(grant_dependency IS NULL, NULL, least(greatest(1 - grant_dependency, 0), 1) * 20) AS diversity_points,
    if(program_expense_ratio IS NULL, NULL, least(greatest(program_expense_ratio, 0), 1) * 20) AS program_points,
    if(surplus_margin IS NULL, NULL, least(greatest(surplus_margin * 100, 0), 15)) AS surplus_points,
    if(debt_ratio IS NULL, NULL, least(greatest((1 - debt_ratio) * 15, 0), 15)) AS debt_points,
    round_even((reserve_points + diversity_points + program_points + surplus_points + debt_points) * 10, 0) / 10
        AS resilience_score,
    CASE WHEN resilience_score >= 70 THEN 'Strong' WHEN resilience_score >= 40 THEN 'Moderate' ELSE 'At Risk' END
        AS health_label
FROM master_table
