SELECT orchard_id, depth_cm, count(*) AS n_pairs, avg(diff) AS mean_diff,
       avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM (
    SELECT orchard_id, deep.depth_cm, deep.avg_soil_temp - shallow.avg_soil_temp AS diff
    FROM depth_daily_means deep
    JOIN depth_daily_means shallow USING (orchard_id, plot_id, measurement_date)
    WHERE deep.depth_cm IN (60, 90) AND shallow.depth_cm = 30
)
WHERE diff IS NOT NULL
GROUP BY ALL
