SELECT ein, tax_year,
    upper(nullif(regexp_extract(ntee_cd, '[^\pZ\t-\r\x{85}]'), '')) AS ntee_group,
    CASE ntee_group
        WHEN 'A' THEN 'Arts, Culture & Humanities' WHEN 'B' THEN 'Education'
        WHEN 'C' THEN 'Environment & Animals' WHEN 'D' THEN 'Environment & Animals'
        WHEN 'E' THEN 'Healthcare' WHEN 'F' THEN 'Mental Health & Crisis'
        WHEN 'G' THEN 'Diseases & Medical Research' WHEN 'H' THEN 'Diseases & Medical Research'
        WHEN 'I' THEN 'Crime & Legal' WHEN 'J' THEN 'Employment & Jobs'
        WHEN 'K' THEN 'Food, Agriculture & Nutrition' WHEN 'L' THEN 'Housing & Shelter'
        WHEN 'M' THEN 'Public Safety & Disaster Relief' WHEN 'N' THEN 'Recreation & Sports'
        WHEN 'O' THEN 'Youth Development' WHEN 'P' THEN 'Human Services'
        WHEN 'Q' THEN 'International Affairs' WHEN 'R' THEN 'Civil Rights & Advocacy'
        WHEN 'S' THEN 'Community Improvement' WHEN 'T' THEN 'Philanthropy & Grantmaking'
        WHEN 'U' THEN 'Science & Technology' WHEN 'V' THEN 'Social Science Research'
        WHEN 'W' THEN 'Public Policy' WHEN 'X' THEN 'Religion'
        WHEN 'Y' THEN 'Mutual Benefit' WHEN 'Z' THEN 'Unknown / Unclassified'
    END AS code_sector
FROM clean_panel
