SELECT * EXCLUDE (blacked_out)
FROM filled_days
WHERE NOT blacked_out
