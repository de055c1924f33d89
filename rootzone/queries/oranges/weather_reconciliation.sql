SELECT field_id, date, coalesce(n_daily, 0) AS n_daily, coalesce(n_halfhourly, 0) AS n_halfhourly,
       temp AS daily_temp, halfhourly_temp, precip_mm AS daily_precip, halfhourly_precip
FROM daily_weather
FULL JOIN (
    SELECT field_id, datetime::DATE AS date, count(*) AS n_halfhourly,
           avg(avg_temp) AS halfhourly_temp, sum(precipitation) AS halfhourly_precip
    FROM revised_weather
    GROUP BY ALL
) USING (field_id, date)
