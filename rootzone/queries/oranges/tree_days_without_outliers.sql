SELECT * REPLACE (if(avg_swp < -2, NULL, avg_swp) AS avg_swp),
       coalesce(d.avg_swp < -2, false) AS was_outlier
FROM tree_days_with_labels d
