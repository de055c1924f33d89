WITH train AS (
    SELECT
        avg_moist_30, avg_moist_60, avg_moist_90, avg_soil_temp_30, eto, precip_daily,
        irrigation_amount, swp_mpa
    FROM split_wide_rows
    WHERE split = 'train'
), ranges AS (
    SELECT min(COLUMNS(*)) AS '\0_low',
           nullif(max(COLUMNS(*)) - min(COLUMNS(*)), 0) AS '\0_width'
    FROM train
)
SELECT * EXCLUDE (r) REPLACE (
    2 * (avg_moist_30 - r.avg_moist_30_low) / r.avg_moist_30_width - 1 AS avg_moist_30,
    2 * (avg_moist_60 - r.avg_moist_60_low) / r.avg_moist_60_width - 1 AS avg_moist_60,
    2 * (avg_moist_90 - r.avg_moist_90_low) / r.avg_moist_90_width - 1 AS avg_moist_90,
    2 * (avg_soil_temp_30 - r.avg_soil_temp_30_low) / r.avg_soil_temp_30_width - 1
        AS avg_soil_temp_30,
    2 * (eto - r.eto_low) / r.eto_width - 1 AS eto,
    2 * (precip_daily - r.precip_daily_low) / r.precip_daily_width - 1 AS precip_daily,
    2 * (irrigation_amount - r.irrigation_amount_low) / r.irrigation_amount_width - 1
        AS irrigation_amount,
    2 * (swp_mpa - r.swp_mpa_low) / r.swp_mpa_width - 1 AS swp_mpa
)
FROM (SELECT *, (SELECT ranges FROM ranges) AS r FROM split_wide_rows)
