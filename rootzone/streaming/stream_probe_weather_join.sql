SELECT row_no AS probe_id, weather_id, tree_id, field_id, slot, vmc_10, vmc_30, vmc_50, vmc_70,
       avg_temp, avg_humidity, wind_speed, wind_dir, radiation, dew_point_kpa, precipitation
FROM readings_with_weather
WHERE feed = 'db'
