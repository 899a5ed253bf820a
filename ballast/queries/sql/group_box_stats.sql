SELECT plot AS group_kind, * EXCLUDE (plot) FROM box_plots WHERE plot IN ('sector', 'size_category')
