SELECT tree_id, read_at::DATE AS date, count(*) AS n_readings, count(DISTINCT file_name) AS n_files,
       avg(COLUMNS('^vmc_.*')) AS '\0', max(delivered_at) AS last_delivered_at
FROM probe_csv_ingest
JOIN csv_files USING (file_name)
GROUP BY 1, 2
