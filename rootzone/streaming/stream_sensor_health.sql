SELECT sensor_id, year(measurement_date)::INT AS year, count(*) AS n_rows,
       count(DISTINCT measurement_date) AS n_days, count(soil_moisture) AS n_values,
       min(measurement_date) AS first_date, max(measurement_date) AS last_date,
       CASE WHEN bool_or(soil_moisture <= -199) THEN 'saturated'
            WHEN n_values = 0 THEN 'empty'
            WHEN n_rows < 20 THEN 'short'
            WHEN n_rows > n_days OR last_date - first_date >= n_days THEN 'gapped'
            ELSE 'kept' END AS verdict
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND measurement_date IS NOT NULL
GROUP BY 1, 2
