SELECT tree_id, date, treatment, avg_swp
FROM tree_daily_table
LEFT JOIN distinct_labels USING (tree_id, date, treatment)
