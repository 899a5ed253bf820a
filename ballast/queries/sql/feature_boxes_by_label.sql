SELECT metric AS feature, group_name::INT AS at_risk, * EXCLUDE (plot, group_name, metric)
FROM box_plots
WHERE plot = 'label'
