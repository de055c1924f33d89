SELECT CASE WHEN p.field_id <> '1' THEN 'train'
            WHEN turn % 2 = 1 THEN 'val'
            ELSE 'test' END AS split,
       composite_group_id, time_idx, p.field_id, avg_swp
FROM fusion_daily_panel p
JOIN shuffled_series ON composite_group_id = series_id
