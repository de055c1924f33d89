SELECT plot_id, depth_cm, measurement_date, avg_moist, amount AS precip_daily
FROM depth_daily_means
LEFT JOIN orchard_rain_records USING (orchard_id, measurement_date)
