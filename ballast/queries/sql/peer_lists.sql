WITH listed AS (
    SELECT peer_group,
        (row_number() OVER (PARTITION BY peer_group ORDER BY tax_period_end DESC NULLS LAST, tax_year DESC, ein))::INT
            AS list_rank,
        ein, tax_year, org_name, state, resilience_score, program_expense_ratio, fundraising_ratio, surplus_margin,
        reserve_months, debt_ratio
    FROM scored_master JOIN peer_groups USING (ein, tax_year)
)
SELECT lookup_id, listed.* EXCLUDE (peer_group) FROM org_snapshots JOIN listed USING (peer_group) WHERE list_rank <= 200
