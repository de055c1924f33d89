SELECT d.* EXCLUDE (n_readings), o.orchard_name, o.soil_text_0to30cm,
       e.amount AS eto, r.amount AS precip_daily,
       coalesce(t.irrigation_treatment, 'FI') AS irrigation_treatment,
       coalesce(t.pruning_treatment, 'NRP') AS pruning_treatment,
       coalesce(i.amount, 0) AS irrigation_amount, s.amount AS swp_mpa
FROM depth_daily_means d
JOIN orchard o ON o.orchard_id = d.orchard_id
JOIN station_records e ON e.kind = 'eto' AND e.measurement_date = d.measurement_date
LEFT JOIN orchard_rain_records r
       ON r.orchard_id = d.orchard_id AND r.measurement_date = d.measurement_date
LEFT JOIN plot_treatments t ON t.plot_id = d.plot_id AND t.treatment_year = d.measurement_year
LEFT JOIN log_entries i
       ON i.kind = 'irrigation' AND i.plot_id = d.plot_id
      AND i.measurement_date = d.measurement_date
LEFT JOIN log_entries s
       ON s.kind = 'swp' AND s.plot_id = d.plot_id AND s.measurement_date = d.measurement_date
