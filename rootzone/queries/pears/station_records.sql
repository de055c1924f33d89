SELECT station_id, kind, measurement_date::DATE AS measurement_date, nullif(amount, 'NaN') AS amount
FROM station_daily
