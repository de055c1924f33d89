SELECT split, tree_id || '_' || year AS composite_group_id, time_idx, date, avg_swp
FROM split_daily_rows
