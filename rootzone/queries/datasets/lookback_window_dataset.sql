WITH firsts AS (
    SELECT composite_group_id, datetime, min(time_idx) AS step_idx
    FROM fusion_subdaily_dataset
    GROUP BY ALL
), wanted AS (
    SELECT split, composite_group_id, time_idx, steps_back::INTEGER AS steps_back,
           datetime - steps_back * INTERVAL 4 HOUR AS datetime, avg_swp AS label
    FROM fusion_subdaily_dataset, range(31) AS steps (steps_back)
    WHERE avg_swp IS NOT NULL
), features AS (
    SELECT DISTINCT ON (composite_group_id, time_idx)
           composite_group_id, time_idx, vmc_10, vmc_30, vmc_50, vmc_70,
           avg_temp, dew_point_kpa, wind_speed, radiation, precipitation, irr_mm
    FROM fusion_subdaily_dataset
)
SELECT w.* EXCLUDE (label), f.time_idx IS NOT NULL AS present,
       f.* EXCLUDE (composite_group_id, time_idx), label
FROM wanted w
LEFT JOIN firsts USING (composite_group_id, datetime)
LEFT JOIN features f
       ON f.composite_group_id = w.composite_group_id
      AND f.time_idx = if(steps_back = 0, w.time_idx, step_idx)
