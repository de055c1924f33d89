SELECT feed, file_name, row_no, tree_id, slot, weather_id,
       avg_temp, avg_humidity, wind_speed, wind_dir, radiation, dew_point_kpa, precipitation
FROM readings_with_weather
