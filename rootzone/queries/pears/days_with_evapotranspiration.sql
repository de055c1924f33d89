SELECT plot_id, depth_cm, measurement_date, avg_moist, amount AS eto
FROM depth_daily_means
JOIN station_records USING (measurement_date)
WHERE kind = 'eto'
