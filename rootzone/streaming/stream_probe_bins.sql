SELECT tree_id, time_bucket(INTERVAL 4 HOUR, slot) AS bin_start, count(*) AS n_readings,
       avg(COLUMNS('^vmc_.*')) AS '\0'
FROM stream_probe_ingest
GROUP BY tree_id, bin_start
