SELECT orchard_id, plot_id, measurement_date, count(*) AS n_readings,
       avg(soil_moisture) FILTER (depth_cm = 30) AS avg_moist_30,
       avg(soil_moisture) FILTER (depth_cm = 60) AS avg_moist_60,
       avg(soil_moisture) FILTER (depth_cm = 90) AS avg_moist_90,
       avg(soil_temp) FILTER (depth_cm = 30) AS avg_soil_temp_30
FROM sensor_readings
JOIN field_sensor USING (sensor_id)
JOIN plot USING (plot_id)
WHERE measurement_date IS NOT NULL AND depth_cm IN (30, 60, 90)
GROUP BY ALL
