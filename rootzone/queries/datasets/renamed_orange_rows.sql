SELECT split, composite_group_id, time_idx, 1 AS croptype,
       vmc_10 AS avg_moist_30, vmc_30 AS avg_moist_60,
       (vmc_10 IS NULL)::INT AS avg_moist_30_missing, (vmc_30 IS NULL)::INT AS avg_moist_60_missing,
       treatment AS irrigation_treatment, eto_mm AS eto, precip_mm AS precip_daily,
       irr_mm AS irrigation_amount, avg_swp AS swp_mpa,
       tree_id, date, month, year, field_id, plot_id, vmc_50, vmc_70, temp
FROM fusion_daily_dataset
