SELECT tree_id, count(*) AS n_rows,
       count(*) FILTER (state = 'sentinel') AS n_sentinel,
       count(*) FILTER (state = 'null') AS n_null,
       count(*) FILTER (state = 'bad_time') AS n_bad_time,
       count(*) FILTER (state IS NULL) AS n_sound,
       count(*) - count(nullif(nullif(COLUMNS('^vmc_(.*)'), 'NaN'), -1)) AS 'bad_\1'
FROM (
    SELECT *, CASE WHEN -1 IN (vmc_10, vmc_30, vmc_50, vmc_70) THEN 'sentinel'
                   WHEN nullif(vmc_10 + vmc_30 + vmc_50 + vmc_70, 'NaN') IS NULL THEN 'null'
                   WHEN read_at IS NULL THEN 'bad_time' END AS state
    FROM vol_water_content
    LEFT JOIN readable_times ON time_text = datetime
)
GROUP BY tree_id
