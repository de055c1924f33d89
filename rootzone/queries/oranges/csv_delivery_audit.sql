WITH good AS (
    SELECT file_name, count(*) AS n_good
    FROM (
        SELECT file_name FROM probe_csv_ingest
        UNION ALL
        SELECT file_name FROM irrigation_csv_ingest
    )
    GROUP BY ALL
), counted AS (
    SELECT file_name, count(*) FILTER (line_no > 1 AND line <> '') AS n_lines,
           arg_min(cells, line_no) AS header,
           if(file_name LIKE 'probes/%',
              ['datetime', 'treatment', 'tree_id', 'vmc_10', 'vmc_30', 'vmc_50', 'vmc_70'],
              ['date', 'field_id', 'irr_mm', 'plot_id', 'treatment']) AS expected
    FROM delivered_lines
    GROUP BY file_name
)
SELECT file_name, coalesce(n_good, 0) AS n_accepted, n_lines - n_accepted AS n_rejected,
       coalesce(
           array_to_string([name FOR name IN expected IF NOT list_contains(header, name)], ','), ''
       ) AS missing_columns,
       nullif(
           first(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name), file_name
       ) AS copy_of
FROM csv_files
JOIN counted USING (file_name)
LEFT JOIN good USING (file_name)
WHERE file_name LIKE 'probes/%' OR file_name LIKE 'irrigation/%'
