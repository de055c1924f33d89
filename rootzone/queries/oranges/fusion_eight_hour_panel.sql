SELECT * EXCLUDE (bin_hours)
FROM subdaily_panels_by_width
WHERE bin_hours = 8
