SELECT *, (
    greatest(step_days - 1, 0) - (
        SELECT count(DISTINCT measurement_date)
        FROM station_records
        WHERE kind = 'eto' AND measurement_date > from_date AND measurement_date < to_date
    )
)::INT AS days_without_eto
FROM (
    SELECT orchard_id, plot_id, depth_cm, measurement_year,
           previous_date AS from_date, measurement_date AS to_date,
           (measurement_date - previous_date)::INT AS step_days, count(*) AS n_steps
    FROM long_rows_with_steps
    WHERE measurement_date - previous_date <> 1
    GROUP BY ALL
)
