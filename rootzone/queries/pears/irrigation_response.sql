SELECT e.plot_id, e.date, b.depth_cm, e.irrigation_mm,
       b.avg_moist AS moist_before, a.avg_moist AS moist_after,
       a.avg_moist - b.avg_moist AS change_kpa
FROM (
    SELECT plot_id, measurement_date AS date, sum(amount) AS irrigation_mm
    FROM log_entries
    WHERE kind = 'irrigation' AND amount > 0
    GROUP BY ALL
) e
JOIN depth_daily_means b ON b.plot_id = e.plot_id AND b.measurement_date = e.date - 1
JOIN depth_daily_means a
  ON a.plot_id = e.plot_id AND a.measurement_date = e.date + 1 AND a.depth_cm = b.depth_cm
WHERE a.avg_moist IS NOT NULL AND b.avg_moist IS NOT NULL
