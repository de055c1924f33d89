SELECT * EXCLUDE (bin_hours)
FROM scaled_subdaily_rows
WHERE bin_hours = 4
