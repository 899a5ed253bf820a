SELECT ein, tax_year,
    contributions_grants_cy - government_grants_amt AS private_gifts,
    government_grants_amt AS government_grants,
    program_service_rev_cy AS program_revenue,
    investment_income_cy AS investment_income,
    other_revenue_cy AS other_revenue,
    private_gifts + government_grants + program_revenue + investment_income + other_revenue AS stream_sum,
    total_revenue_cy - stream_sum AS unexplained_revenue
FROM clean_panel
