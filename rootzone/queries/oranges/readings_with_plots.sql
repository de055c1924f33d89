SELECT feed, file_name, row_no, tree_id, slot, plot_id
FROM probe_readings_aligned
LEFT JOIN trees USING (tree_id)
