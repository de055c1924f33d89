SELECT field_id, time_bucket(INTERVAL 4 HOUR, datetime) AS bin_start, count(*) AS n_rows,
       avg(COLUMNS('^(avg_|wind_|radiation|dew_point).*')) AS '\0',
       coalesce(sum(precipitation), 0) AS precipitation
FROM revised_weather
GROUP BY field_id, bin_start
