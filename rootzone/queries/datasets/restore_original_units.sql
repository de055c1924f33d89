-- Each value of the panel, unless the stored dataset holds a null in its place.
SELECT d.split, p.series_id, time_idx, p.date, p.treatment,
       if(d.vmc_10 IS NULL, NULL, p.vmc_10) AS vmc_10,
       if(d.vmc_30 IS NULL, NULL, p.vmc_30) AS vmc_30,
       if(d.vmc_50 IS NULL, NULL, p.vmc_50) AS vmc_50,
       if(d.vmc_70 IS NULL, NULL, p.vmc_70) AS vmc_70,
       if(d.temp IS NULL, NULL, p.temp) AS temp,
       if(d.precip_mm IS NULL, NULL, p.precip_mm) AS precip_mm,
       if(d.eto_mm IS NULL, NULL, p.eto_mm) AS eto_mm,
       if(d.irr_mm IS NULL, NULL, p.irr_mm) AS irr_mm,
       if(d.avg_swp IS NULL, NULL, p.avg_swp) AS avg_swp
FROM fusion_daily_dataset d
JOIN fusion_daily_panel p USING (tree_id, year, time_idx)
