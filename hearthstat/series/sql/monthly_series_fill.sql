SELECT indicator_id, region_id, month, level, n_values, filled FROM monthly_grid
