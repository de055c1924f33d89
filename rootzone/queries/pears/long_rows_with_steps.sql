SELECT *, lag(measurement_date) OVER (
           PARTITION BY plot_id, depth_cm, measurement_year ORDER BY measurement_date
       ) AS previous_date
FROM depth_long_table
