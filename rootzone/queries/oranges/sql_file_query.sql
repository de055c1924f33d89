SELECT *
FROM vol_water_content
WHERE nullif(COLUMNS('^vmc_'), 'NaN') <> -1
