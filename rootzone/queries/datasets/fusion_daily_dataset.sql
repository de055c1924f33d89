WITH train AS (
    SELECT
        vmc_10, vmc_30, vmc_50, vmc_70, temp, precip_mm, eto_mm, irr_mm, avg_swp
    FROM split_daily_rows
    WHERE split = 'train'
), ranges AS (
    SELECT min(COLUMNS(*)) AS '\0_low',
           nullif(max(COLUMNS(*)) - min(COLUMNS(*)), 0) AS '\0_width'
    FROM train
)
SELECT * EXCLUDE (r) REPLACE (
    2 * (vmc_10 - r.vmc_10_low) / r.vmc_10_width - 1 AS vmc_10,
    2 * (vmc_30 - r.vmc_30_low) / r.vmc_30_width - 1 AS vmc_30,
    2 * (vmc_50 - r.vmc_50_low) / r.vmc_50_width - 1 AS vmc_50,
    2 * (vmc_70 - r.vmc_70_low) / r.vmc_70_width - 1 AS vmc_70,
    2 * (temp - r.temp_low) / r.temp_width - 1 AS temp,
    2 * (precip_mm - r.precip_mm_low) / r.precip_mm_width - 1 AS precip_mm,
    2 * (eto_mm - r.eto_mm_low) / r.eto_mm_width - 1 AS eto_mm,
    2 * (irr_mm - r.irr_mm_low) / r.irr_mm_width - 1 AS irr_mm,
    2 * (avg_swp - r.avg_swp_low) / r.avg_swp_width - 1 AS avg_swp
)
FROM (SELECT *, (SELECT ranges FROM ranges) AS r FROM split_daily_rows)
