WITH cells AS (
    SELECT tree_id, read_at, feed, unnest([10, 30, 50, 70]) AS depth_cm,
           nullif(unnest([vmc_10, vmc_30, vmc_50, vmc_70]), -1) AS value
    FROM probe_readings_aligned
    WHERE tree_id IN (
        SELECT tree_id FROM probe_readings_aligned GROUP BY tree_id HAVING count(DISTINCT feed) = 2
    )
), instants AS (
    SELECT tree_id, depth_cm, avg(value) FILTER (feed = 'db') AS db,
           avg(value) FILTER (feed = 'csv') AS csv
    FROM cells
    GROUP BY tree_id, depth_cm, read_at
)
SELECT tree_id, depth_cm, count(db) FILTER (csv IS NULL) AS n_db_only,
       count(csv) FILTER (db IS NULL) AS n_csv_only, count(csv - db) AS n_both,
       avg(csv - db) AS mean_diff, max(abs(csv - db)) AS max_abs_diff
FROM instants
GROUP BY tree_id, depth_cm
