-- Each crop's values before scaling, unless the stored dataset holds a null in their place.
SELECT d.split, 0 AS croptype,
       p.orchard_id || '_' || p.plot_id || '_' || p.measurement_year AS series_id,
       time_idx, p.irrigation_treatment,
       if(d.avg_moist_30 IS NULL, NULL, p.avg_moist_30) AS avg_moist_30,
       if(d.avg_moist_60 IS NULL, NULL, p.avg_moist_60) AS avg_moist_60,
       if(d.eto IS NULL, NULL, p.eto) AS eto,
       if(d.precip_daily IS NULL, NULL, p.precip_daily) AS precip_daily,
       if(d.irrigation_amount IS NULL, NULL, p.irrigation_amount) AS irrigation_amount,
       if(d.swp_mpa IS NULL, NULL, p.swp_mpa) AS swp_mpa
FROM depth_profile_dataset d
JOIN coded_wide_rows p USING (composite_group_id, time_idx)
UNION ALL
SELECT split, 1, series_id, time_idx, treatment, vmc_10, vmc_30, eto_mm, precip_mm, irr_mm, avg_swp
FROM restore_original_units
