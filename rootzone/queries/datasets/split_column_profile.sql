SELECT croptype, split, column_name, count(*) AS n_rows, count(*) - count(amount) AS n_null,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value,
       count(*) FILTER (abs(amount) > 1.000000001) AS n_outside
FROM pooled_dataset
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    avg_moist_30, avg_moist_60, eto, precip_daily, irrigation_amount, swp_mpa
))
GROUP BY ALL
