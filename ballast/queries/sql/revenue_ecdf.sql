SELECT least(total_revenue_cy, 50000000) AS revenue, count(*) AS row_count,
    (sum(count(*)) OVER (ORDER BY revenue))::BIGINT AS cumulative_rows,
    cumulative_rows / sum(count(*)) OVER () AS cumulative_share
FROM master_table
GROUP BY revenue
