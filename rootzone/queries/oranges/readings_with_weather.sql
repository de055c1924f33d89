SELECT r.*, t.plot_id, w.id AS weather_id, w.* EXCLUDE (id, field_id, datetime)
FROM probe_readings_aligned r
LEFT JOIN trees t ON t.tree_id = r.tree_id
LEFT JOIN halfhourly_weather_clean w ON w.field_id = r.field_id AND w.datetime = r.slot
