SELECT orchard_id, plot_id, depth_cm, min(measurement_year) AS measurement_year, measurement_date,
       avg(soil_moisture) AS avg_moist, avg(soil_temp) AS avg_soil_temp, count(*) AS n_readings
FROM sensor_readings
JOIN field_sensor USING (sensor_id)
JOIN plot USING (plot_id)
GROUP BY orchard_id, plot_id, depth_cm, measurement_date
