WITH codes AS (
    SELECT p.series_id, p.treatment, d.composite_group_id, d.treatment AS treatment_code
    FROM fusion_daily_panel p
    JOIN split_daily_rows d USING (tree_id, year, time_idx)
), train AS (
    SELECT
        vmc_10, vmc_30, vmc_50, vmc_70, temp, precip_mm, eto_mm
    FROM split_daily_rows
    WHERE split = 'train'
), ranges AS (
    SELECT min(COLUMNS(*)) AS '\0_low',
           nullif(max(COLUMNS(*)) - min(COLUMNS(*)), 0) AS '\0_width'
    FROM train
)
SELECT tree_id, date, s.composite_group_id, t.treatment_code AS treatment,
    2 * (vmc_10 - r.vmc_10_low) / r.vmc_10_width - 1 AS vmc_10,
    2 * (vmc_30 - r.vmc_30_low) / r.vmc_30_width - 1 AS vmc_30,
    2 * (vmc_50 - r.vmc_50_low) / r.vmc_50_width - 1 AS vmc_50,
    2 * (vmc_70 - r.vmc_70_low) / r.vmc_70_width - 1 AS vmc_70,
    2 * (temp - r.temp_low) / r.temp_width - 1 AS temp,
    2 * (precip_mm - r.precip_mm_low) / r.precip_mm_width - 1 AS precip_mm,
    2 * (eto_mm - r.eto_mm_low) / r.eto_mm_width - 1 AS eto_mm
FROM (SELECT *, (SELECT ranges FROM ranges) AS r FROM tree_daily_table) d
LEFT JOIN (SELECT DISTINCT series_id, composite_group_id FROM codes) s
       ON s.series_id = d.tree_id || '_' || year(d.date)
LEFT JOIN (SELECT DISTINCT treatment, treatment_code FROM codes) t
       ON t.treatment IS NOT DISTINCT FROM d.treatment
