SELECT orchard_id, date_trunc('month', measurement_date)::DATE AS month_start, count(*) AS n_days,
       count(*) FILTER (n_records > 1) AS n_doubled_days,
       sum(rain) AS precip_mm, max(rain) AS max_day_mm
FROM (
    SELECT orchard_id, measurement_date, count(*) AS n_records, avg(amount) AS rain
    FROM orchard_rain_records
    GROUP BY ALL
)
GROUP BY ALL
