SELECT *
FROM tree_binned_table
WHERE avg_temp IS NOT NULL AND avg_humidity IS NOT NULL
