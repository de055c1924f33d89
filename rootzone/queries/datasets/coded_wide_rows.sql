-- The wide table with its time index and codes. A code ranks the first row that holds the value.
WITH placed AS (
    SELECT *, row_number() OVER (
               ORDER BY orchard_id, plot_id, measurement_date, measurement_year
           ) AS place
    FROM depth_wide_table
), firsts AS (
    SELECT *, min(place) OVER (PARTITION BY plot_id, measurement_year) AS series_at,
           min(place) OVER (PARTITION BY irrigation_treatment) AS irrigation_at,
           min(place) OVER (PARTITION BY pruning_treatment) AS pruning_at
    FROM placed
)
SELECT * EXCLUDE (place, series_at, irrigation_at, pruning_at),
       month(measurement_date)::INT AS month,
       row_number() OVER (PARTITION BY series_at ORDER BY place) - 1 AS time_idx,
       dense_rank() OVER (ORDER BY series_at) - 1 AS composite_group_id,
       dense_rank() OVER (ORDER BY irrigation_at) - 1 AS irrigation_code,
       dense_rank() OVER (ORDER BY pruning_at) - 1 AS pruning_code
FROM firsts
