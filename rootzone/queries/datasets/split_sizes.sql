SELECT split, count(time_idx) AS n_rows, count(DISTINCT composite_group_id) AS n_series,
       count(avg_swp) AS n_labels
FROM unnest(['train', 'val', 'test']) splits (split)
LEFT JOIN split_daily_rows USING (split)
GROUP BY split
