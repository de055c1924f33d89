WITH train AS (
    SELECT
        bin_hours, vmc_10, vmc_30, vmc_50, vmc_70, avg_temp, dew_point_kpa, wind_speed,
        radiation, precipitation, irr_mm, avg_swp
    FROM split_subdaily_rows
    WHERE split = 'train'
), ranges AS (
    SELECT bin_hours, min(COLUMNS(* EXCLUDE (bin_hours))) AS '\0_low',
           nullif(max(COLUMNS(* EXCLUDE (bin_hours))) - min(COLUMNS(* EXCLUDE (bin_hours))), 0)
               AS '\0_width'
    FROM train
    GROUP BY bin_hours
)
SELECT * EXCLUDE (r) REPLACE (
    2 * (vmc_10 - r.vmc_10_low) / r.vmc_10_width - 1 AS vmc_10,
    2 * (vmc_30 - r.vmc_30_low) / r.vmc_30_width - 1 AS vmc_30,
    2 * (vmc_50 - r.vmc_50_low) / r.vmc_50_width - 1 AS vmc_50,
    2 * (vmc_70 - r.vmc_70_low) / r.vmc_70_width - 1 AS vmc_70,
    2 * (avg_temp - r.avg_temp_low) / r.avg_temp_width - 1 AS avg_temp,
    2 * (dew_point_kpa - r.dew_point_kpa_low) / r.dew_point_kpa_width - 1 AS dew_point_kpa,
    2 * (wind_speed - r.wind_speed_low) / r.wind_speed_width - 1 AS wind_speed,
    2 * (radiation - r.radiation_low) / r.radiation_width - 1 AS radiation,
    2 * (precipitation - r.precipitation_low) / r.precipitation_width - 1 AS precipitation,
    2 * (irr_mm - r.irr_mm_low) / r.irr_mm_width - 1 AS irr_mm,
    2 * (avg_swp - r.avg_swp_low) / r.avg_swp_width - 1 AS avg_swp
)
FROM (
    SELECT *, (SELECT ranges FROM ranges WHERE ranges.bin_hours = s.bin_hours) AS r
    FROM split_subdaily_rows s
)
