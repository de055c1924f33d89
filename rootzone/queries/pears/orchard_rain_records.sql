SELECT orchard_id, measurement_date, amount
FROM (SELECT orchard_id, unnest(station_ids) AS station_id FROM orchard)
JOIN station_records USING (station_id)
WHERE kind = 'precip' AND measurement_date IS NOT NULL
