SELECT * REPLACE (
    nullif(soil_moisture, 'NaN') AS soil_moisture,
    nullif(soil_temp, 'NaN') AS soil_temp
)
FROM soil_moisture
