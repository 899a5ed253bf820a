SELECT ein, tax_year,
    CASE
        WHEN regexp_matches(lower(mission), 'school|education|student|university|college') THEN 'Education'
        WHEN regexp_matches(lower(mission), 'health|hospital|medical|clinic|patient') THEN 'Healthcare'
        WHEN regexp_matches(lower(mission), 'housing|shelter|homeless') THEN 'Housing & Shelter'
        WHEN regexp_matches(lower(mission), 'food|hunger|meal|nutrition') THEN 'Food, Agriculture & Nutrition'
        WHEN regexp_matches(lower(mission), 'art|museum|cultural|theater|music') THEN 'Arts, Culture & Humanities'
        WHEN regexp_matches(lower(mission), 'environment|conservation|wildlife|nature') THEN 'Environment & Animals'
        WHEN regexp_matches(lower(mission), 'youth|child|kid') THEN 'Youth Development'
        WHEN regexp_matches(lower(mission), 'church|faith|ministry|religious|worship') THEN 'Religion'
        WHEN regexp_matches(lower(mission), 'community|civic|neighborhood') THEN 'Community Improvement'
        WHEN regexp_matches(lower(mission), 'research|science|technology') THEN 'Science & Technology'
        ELSE 'Human Services'
    END AS mission_sector,
    coalesce(code_sector, mission_sector) AS sector,
    if(code_sector IS NULL, 'mission', 'code') AS sector_source
FROM clean_panel JOIN code_sectors USING (ein, tax_year)
