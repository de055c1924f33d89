SELECT orchard_id, plot_id, measurement_year, measurement_date,
       coalesce(avg_moist_30, 1) AS avg_moist_30,
       coalesce(avg_moist_60, 1) AS avg_moist_60,
       coalesce(avg_moist_90, 1) AS avg_moist_90,
       (p.avg_moist_30 IS NULL)::INT AS avg_moist_30_missing,
       (p.avg_moist_60 IS NULL)::INT AS avg_moist_60_missing,
       (p.avg_moist_90 IS NULL)::INT AS avg_moist_90_missing,
       coalesce(avg_soil_temp_30, -10) AS avg_soil_temp_30,
       orchard_name, soil_text_0to30cm, eto, precip_daily,
       irrigation_treatment, pruning_treatment, irrigation_amount, swp_mpa,
       bool_or(coalesce(p.avg_moist_30, p.avg_moist_60, p.avg_moist_90) IS NULL)
           OVER (PARTITION BY plot_id, measurement_year) AS blacked_out
FROM pivoted_days p
