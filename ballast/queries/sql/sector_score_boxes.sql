SELECT group_name AS sector, (row_number() OVER (ORDER BY round(median_value, 2) DESC, group_name))::INT AS score_rank,
    * EXCLUDE (plot, group_name, metric)
FROM box_plots
WHERE plot = 'scores'
