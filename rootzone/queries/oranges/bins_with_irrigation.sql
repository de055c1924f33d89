SELECT tree_id, datetime, date, plot_id, field_id, treatment, coalesce(irr_mm, 0) AS irr_mm
FROM tree_binned_table
LEFT JOIN irrigation_csv_ingest USING (date, plot_id, field_id, treatment)
