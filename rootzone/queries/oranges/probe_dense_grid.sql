WITH binned AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, slot) AS bin_start FROM probe_readings_aligned
), grid AS (
    SELECT tree_id,
           unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 4 HOUR)) AS bin_start
    FROM binned
    GROUP BY tree_id
)
SELECT tree_id, bin_start, count(slot) AS n_readings, avg(COLUMNS('^vmc_.*')) AS '\0'
FROM grid
LEFT JOIN binned USING (tree_id, bin_start)
GROUP BY tree_id, bin_start
