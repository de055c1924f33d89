SELECT orchard_id, orchard_name, plot_id, depth_cm, r.*
FROM sensor_readings r
JOIN field_sensor USING (sensor_id)
JOIN plot USING (plot_id)
JOIN orchard USING (orchard_id)
