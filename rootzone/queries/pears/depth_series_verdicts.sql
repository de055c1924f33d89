SELECT orchard_id, plot_id, depth_cm, measurement_year, count(*) AS n_rows,
       min(measurement_date) AS first_date, max(measurement_date) AS last_date,
       CASE WHEN bool_or(avg_moist <= -199) THEN 'saturated'
            WHEN count(avg_moist) = 0 THEN 'empty'
            WHEN count(*) < 20 THEN 'short'
            WHEN bool_or(measurement_date - previous_date <> 1) THEN 'gapped'
            ELSE 'kept' END AS verdict
FROM long_rows_with_steps
GROUP BY ALL
