-- One row per plot, depth, day and combination of matching records, from a table per kind of record.
WITH means AS (
    SELECT plot_id, depth_cm, CAST(measurement_date AS DATE) AS day,
           min(measurement_year) AS measurement_year,
           avg(soil_moisture) AS avg_moist, avg(soil_temp) AS avg_soil_temp
    FROM readings JOIN sensors USING (sensor_id)
    GROUP BY ALL
), sites AS (
    SELECT * FROM plots JOIN orchards USING (orchard_id)
), demand AS (
    SELECT CAST(measured_at AS DATE) AS day, eto
    FROM evapotranspiration SEMI JOIN stations USING (station_id)
), gauged AS (
    SELECT orchard_id, CAST(measured_at AS DATE) AS day, precip_daily
    FROM rain SEMI JOIN stations USING (station_id) JOIN allocations USING (station_id)
), seasons AS (
    SELECT plot_id, treatment_year AS measurement_year, irrigation_treatment, pruning_treatment
    FROM treatments
), watered AS (
    SELECT plot_id, CAST(logged_at AS DATE) AS day, irrigation_amount FROM irrigation
), stressed AS (
    SELECT plot_id, CAST(logged_at AS DATE) AS day, swp_mpa FROM labels
)
SELECT orchard_id, plot_id, depth_cm, measurement_year, day AS measurement_date,
       avg_moist, avg_soil_temp, orchard_name, soil_text_0to30cm, eto, precip_daily,
       irrigation_treatment, pruning_treatment, irrigation_amount, swp_mpa
FROM means
JOIN demand USING (day)
LEFT JOIN watered USING (plot_id, day)
LEFT JOIN stressed USING (plot_id, day)
LEFT JOIN seasons USING (plot_id, measurement_year)
JOIN sites USING (plot_id)
LEFT JOIN gauged USING (orchard_id, day)
