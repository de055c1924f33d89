SELECT d.composite_group_id, p.* EXCLUDE (series_id) REPLACE (d.treatment AS treatment)
FROM fusion_daily_panel p
JOIN split_daily_rows d USING (tree_id, year, time_idx)
WHERE d.split <> 'test'
