SELECT tree_id, date, count(*) AS n_readings, avg(COLUMNS('^vmc_.*')) AS '\0',
       max(row_no) AS last_id
FROM probe_readings_aligned
WHERE feed = 'db'
GROUP BY tree_id, date
