SELECT tree_id, date + INTERVAL 12 HOUR AS datetime, treatment, avg_swp, avg_swp < -2 AS is_outlier
FROM distinct_labels
WHERE COLUMNS(*) IS NOT NULL
