WITH placed AS (
    SELECT *, row_number() OVER (
               ORDER BY orchard_id, plot_id, depth_cm NULLS FIRST, measurement_date
           ) AS place
    FROM kept_long_rows
), firsts AS (
    SELECT *, min(place) OVER (PARTITION BY plot_id, depth_cm, measurement_year) AS series_at,
           min(place) OVER (PARTITION BY irrigation_treatment) AS irrigation_at,
           min(place) OVER (PARTITION BY pruning_treatment) AS pruning_at,
           if(measurement_date <= DATE '2009-01-01', ['train'], ['val', 'test']) AS splits
    FROM placed
), coded AS (
    SELECT split, dense_rank() OVER (ORDER BY series_at) - 1 AS composite_group_id,
           dense_rank() OVER (PARTITION BY series_at ORDER BY place) - 1 AS time_idx,
           orchard_id, plot_id, depth_cm, measurement_date, measurement_year,
           month(measurement_date)::INT AS month, avg_moist, avg_soil_temp,
           orchard_name, soil_text_0to30cm, eto, precip_daily,
           dense_rank() OVER (ORDER BY irrigation_at) - 1 AS irrigation_treatment,
           dense_rank() OVER (ORDER BY pruning_at) - 1 AS pruning_treatment, irrigation_amount,
           if(split = if(day(measurement_date) > 14, 'val', 'test'), NULL, swp_mpa) AS swp_mpa
    FROM (SELECT *, unnest(splits) AS split FROM firsts)
), train AS (
    SELECT
        avg_moist, avg_soil_temp, eto, precip_daily, irrigation_amount, swp_mpa
    FROM coded
    WHERE split = 'train'
), ranges AS (
    SELECT min(COLUMNS(*)) AS '\0_low',
           nullif(max(COLUMNS(*)) - min(COLUMNS(*)), 0) AS '\0_width'
    FROM train
)
SELECT * EXCLUDE (r) REPLACE (
    2 * (avg_moist - r.avg_moist_low) / r.avg_moist_width - 1 AS avg_moist,
    2 * (avg_soil_temp - r.avg_soil_temp_low) / r.avg_soil_temp_width - 1 AS avg_soil_temp,
    2 * (eto - r.eto_low) / r.eto_width - 1 AS eto,
    2 * (precip_daily - r.precip_daily_low) / r.precip_daily_width - 1 AS precip_daily,
    2 * (irrigation_amount - r.irrigation_amount_low) / r.irrigation_amount_width - 1
        AS irrigation_amount,
    2 * (swp_mpa - r.swp_mpa_low) / r.swp_mpa_width - 1 AS swp_mpa
)
FROM (SELECT *, (SELECT ranges FROM ranges) AS r FROM coded)
