WITH ranges AS (
    SELECT list(min_value ORDER BY column_name) AS low,
           list(nullif(max_value - min_value, 0) ORDER BY column_name) AS width
    FROM scaler_state_export
    WHERE column_name LIKE 'vmc%'
)
SELECT row_no AS id, tree_id, read_at,
       2 * (vmc_10 - low[1]) / width[1] - 1 AS vmc_10,
       2 * (vmc_30 - low[2]) / width[2] - 1 AS vmc_30,
       2 * (vmc_50 - low[3]) / width[3] - 1 AS vmc_50,
       2 * (vmc_70 - low[4]) / width[4] - 1 AS vmc_70
FROM (
    SELECT *, (SELECT low FROM ranges) AS low, (SELECT width FROM ranges) AS width
    FROM probe_readings_aligned
    WHERE feed = 'db'
)
