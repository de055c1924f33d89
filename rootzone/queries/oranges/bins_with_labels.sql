SELECT tree_id, datetime, treatment, avg_swp
FROM tree_binned_table
LEFT JOIN (SELECT *, date + INTERVAL 12 HOUR AS datetime FROM distinct_labels)
    USING (tree_id, datetime, treatment)
