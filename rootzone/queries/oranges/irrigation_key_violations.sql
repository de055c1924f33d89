SELECT tree_id, date, treatment, count(*) AS n_rows,
       min(coalesce(irr_mm, 0)) AS min_irr_mm, max(coalesce(irr_mm, 0)) AS max_irr_mm
FROM tree_daily_table
JOIN irrigation_csv_ingest USING (date, plot_id, field_id, treatment)
GROUP BY ALL
HAVING count(*) > 1
