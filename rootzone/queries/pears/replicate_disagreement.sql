SELECT sensor_id, plot_id, depth_cm, count(*) AS n_days, avg(deviation) AS mean_deviation,
       avg(abs(deviation)) AS mean_abs_deviation, max(abs(deviation)) AS max_abs_deviation
FROM (
    SELECT sensor_id, plot_id, depth_cm,
           avg(soil_moisture) - avg(avg(soil_moisture)) OVER (
               PARTITION BY plot_id, depth_cm, measurement_date ORDER BY sensor_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS deviation
    FROM sensor_readings
    JOIN field_sensor USING (sensor_id)
    WHERE soil_moisture IS NOT NULL AND measurement_date IS NOT NULL
      AND plot_id IS NOT NULL AND depth_cm IS NOT NULL
    GROUP BY sensor_id, plot_id, depth_cm, measurement_date
)
WHERE deviation IS NOT NULL
GROUP BY ALL
