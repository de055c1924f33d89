-- The binned table at each bin width, told apart by bin_hours.
SELECT bin_hours, tree_id, time_bucket(to_hours(bin_hours), slot, origin) AS datetime,
       arg_max(date, read_at) AS date, field_id, plot_id,
       any_value(treatment ORDER BY read_at DESC, treatment DESC) AS treatment,
       avg(COLUMNS('^(vmc_|avg_|wind_|radiation|dew_point).*')) AS '\0',
       coalesce(sum(precipitation), 0) AS precipitation
FROM (
    SELECT *, unnest([4, 5, 8]) AS bin_hours,
           (min(slot) OVER (PARTITION BY tree_id))::DATE::TIMESTAMP AS origin
    FROM readings_with_weather
)
GROUP BY bin_hours, tree_id, datetime, field_id, plot_id
