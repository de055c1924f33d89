SELECT string_split(l.tree_id, '_')[-1] AS field_id,
       CASE WHEN l.date IS NULL OR l.tree_id IS NULL OR l.treatment IS NULL THEN 'bad_key'
            WHEN l.avg_swp IS NULL THEN 'no_value'
            WHEN d.tree_id IS NULL THEN 'no_readings'
            WHEN d.treatment IS DISTINCT FROM l.treatment THEN 'treatment_mismatch'
            WHEN l.avg_swp < -2 THEN 'outlier'
            ELSE 'used' END AS fate,
       count(*) AS n_labels, sum(l.n_rows)::BIGINT AS n_rows
FROM distinct_labels l
LEFT JOIN tree_daily_table d ON d.tree_id = l.tree_id AND d.date = l.date
GROUP BY 1, 2
