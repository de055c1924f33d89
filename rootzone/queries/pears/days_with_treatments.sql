SELECT d.plot_id, depth_cm, measurement_date, avg_moist, measurement_year,
       irrigation_treatment, pruning_treatment
FROM depth_daily_means d
LEFT JOIN plot_treatments t ON t.plot_id = d.plot_id AND t.treatment_year = d.measurement_year
