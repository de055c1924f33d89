SELECT plot_id, depth_cm, measurement_date, avg_moist, coalesce(amount, 0) AS irrigation_amount
FROM depth_daily_means
LEFT JOIN (SELECT * FROM log_entries WHERE kind = 'irrigation') USING (plot_id, measurement_date)
