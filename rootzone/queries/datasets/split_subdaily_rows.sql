WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY tree_id, year, time_idx) AS place
    FROM subdaily_panels_by_width
), firsts AS (
    SELECT *, min(place) OVER (PARTITION BY bin_hours, series_id) AS series_at,
           min(place) OVER (PARTITION BY bin_hours, treatment) AS treatment_at
    FROM placed
)
SELECT bin_hours, split,
       dense_rank() OVER (PARTITION BY bin_hours ORDER BY series_at) - 1 AS composite_group_id,
       time_idx, tree_id, datetime, date, hour, month, year, field_id, plot_id,
       dense_rank() OVER (PARTITION BY bin_hours ORDER BY treatment_at) - 1 AS treatment,
       vmc_10, vmc_30, vmc_50, vmc_70, avg_temp, avg_humidity, wind_speed, wind_dir, radiation,
       dew_point_kpa, precipitation, irr_mm,
       if(split = if(day(datetime) > 14, 'val', 'test'), NULL, avg_swp) AS avg_swp
FROM (
    SELECT *, unnest(if(datetime <= TIMESTAMP '2010-07-01', ['train'], ['val', 'test'])) AS split
    FROM firsts
)
