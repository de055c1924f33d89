SELECT tree_id, date, field_id, plot_id, treatment, vmc_10, vmc_30, vmc_50, vmc_70,
       temp, precip_mm, eto_mm
FROM (
    SELECT tree_id, date, field_id, avg(COLUMNS('^vmc_.*')) AS '\0',
           any_value(treatment ORDER BY read_at DESC, treatment DESC) AS treatment
    FROM probe_readings_aligned
    GROUP BY tree_id, date, field_id
)
LEFT JOIN trees USING (tree_id)
LEFT JOIN daily_weather USING (field_id, date)
