SELECT orchard_id, plot_id, measurement_year, measurement_date,
       max(avg_moist) FILTER (depth_cm = 30) AS avg_moist_30,
       max(avg_moist) FILTER (depth_cm = 60) AS avg_moist_60,
       max(avg_moist) FILTER (depth_cm = 90) AS avg_moist_90,
       max(avg_soil_temp) FILTER (depth_cm = 30) AS avg_soil_temp_30,
       orchard_name, soil_text_0to30cm, eto, precip_daily,
       irrigation_treatment, pruning_treatment, irrigation_amount, swp_mpa
FROM kept_long_rows
WHERE depth_cm IN (30, 60, 90) AND measurement_year IS NOT NULL
GROUP BY ALL
HAVING count(avg_moist) + count(avg_soil_temp) > 0
