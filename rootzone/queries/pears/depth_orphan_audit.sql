SELECT source_table,
       CASE WHEN lacks_sensor THEN 'no_sensor'
            WHEN p.plot_id IS NULL THEN 'no_plot'
            WHEN o.orchard_id IS NULL THEN 'no_orchard'
            WHEN r.measurement_date IS NULL THEN 'no_date'
            WHEN e.measurement_date IS NULL THEN 'no_eto'
            ELSE 'linked' END AS outcome,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (
    SELECT 'soil_moisture' AS source_table, m.sensor_id AS id, s.sensor_id IS NULL AS lacks_sensor,
           s.plot_id, m.measurement_date
    FROM soil_moisture m
    LEFT JOIN field_sensor s ON s.sensor_id = m.sensor_id
    UNION ALL
    SELECT 'plot_log', plot_id, false, plot_id, measurement_date FROM log_entries
) r
LEFT JOIN plot p ON p.plot_id = r.plot_id
LEFT JOIN orchard o ON o.orchard_id = p.orchard_id
LEFT JOIN (SELECT DISTINCT measurement_date FROM station_records WHERE kind = 'eto') e
       ON e.measurement_date = r.measurement_date
GROUP BY ALL
