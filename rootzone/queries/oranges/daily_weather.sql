SELECT field_id, read_at::DATE AS date, count(*) AS n_daily, avg(nullif(temp, 'NaN')) AS temp,
       avg(nullif(precip_mm, 'NaN')) AS precip_mm, avg(nullif(eto_mm, 'NaN')) AS eto_mm
FROM daily_meteo m
JOIN readable_times ON time_text = m.date
WHERE field_id IS NOT NULL
GROUP BY 1, 2
