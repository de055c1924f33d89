SELECT *
FROM halfhourly_weather_clean
WHERE field_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY field_id, datetime)
