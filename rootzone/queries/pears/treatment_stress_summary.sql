SELECT measurement_year, irrigation_treatment, pruning_treatment,
       count(DISTINCT plot_id) AS n_plots, count(*) AS n_days, count(swp_mpa) AS n_labels,
       avg(swp_mpa) AS mean_swp, median(swp_mpa) AS median_swp, min(swp_mpa) AS min_swp,
       avg(irrigation_amount) AS mean_irrigation, avg(precip_daily) AS mean_precip,
       avg(eto) AS mean_eto, avg(avg_moist_30) FILTER (avg_moist_30_missing = 0) AS mean_moist_30
FROM depth_wide_table
GROUP BY ALL
