WITH dry AS (
    SELECT *, measurement_date - lag(measurement_date) OVER (
               PARTITION BY plot_id, depth_cm ORDER BY measurement_date
           ) IS DISTINCT FROM 1 AS opens
    FROM depth_daily_means
    WHERE depth_cm IS NOT NULL AND measurement_date IS NOT NULL AND round(avg_moist, 6) <= -80
), dated AS (
    SELECT *, max(measurement_date) FILTER (opens) OVER (
               PARTITION BY plot_id, depth_cm ORDER BY measurement_date
           ) AS start_date
    FROM dry
), spells AS (
    SELECT plot_id, depth_cm, start_date, max(measurement_date) AS end_date,
           count(*)::INT AS n_days, min(avg_moist) AS min_moist
    FROM dated
    GROUP BY ALL
)
SELECT *, (
    SELECT min(amount)
    FROM log_entries l
    WHERE l.kind = 'swp' AND l.plot_id = s.plot_id
      AND l.measurement_date BETWEEN s.start_date AND s.end_date
) AS min_swp
FROM spells s
