-- The added rows without a split list every column even if a dataset is empty.
SELECT croptype, column_name,
       min(amount) FILTER (split = 'train') AS min_value,
       max(amount) FILTER (split = 'train') AS max_value,
       bool_or(split = 'train' AND amount IS NULL) AS had_nulls
FROM (
    SELECT 0 AS croptype, split, column_name, amount
    FROM (FROM split_wide_rows UNION ALL BY NAME SELECT '' AS split)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        avg_moist_30, avg_moist_60, avg_moist_90, avg_soil_temp_30, eto, precip_daily,
        irrigation_amount, swp_mpa
    ))
    UNION ALL
    SELECT 1, split, column_name, amount
    FROM (FROM split_daily_rows UNION ALL BY NAME SELECT '' AS split)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        vmc_10 AS avg_moist_30, vmc_30 AS avg_moist_60, vmc_50, vmc_70, temp,
        precip_mm AS precip_daily, eto_mm AS eto, irr_mm AS irrigation_amount, avg_swp AS swp_mpa
    ))
)
GROUP BY croptype, column_name
