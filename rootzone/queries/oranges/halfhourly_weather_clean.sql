SELECT id, field_id, date_trunc('second', read_at) - to_days((id = 112546)::INT) AS datetime,
       nullif(COLUMNS('^(avg_|wind_|radiation|dew_point|precipitation).*'), 'NaN') AS '\0'
FROM halfhourly_meteo m
JOIN readable_times ON time_text = m.datetime
