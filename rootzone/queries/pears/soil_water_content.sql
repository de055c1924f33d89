SELECT orchard_id, plot_id, depth_cm, measurement_date, avg_moist * 10.197 AS head_cm,
       theta_r + (theta_s - theta_r) / pow(1 + pow(alpha * abs(head_cm), n), 1 - 1 / n) AS vwc,
       alpha IS NOT NULL AS has_curve
FROM depth_daily_means
LEFT JOIN usable_curves USING (orchard_id)
