SELECT column_name,
       min(amount) FILTER (is_train) AS min_value, max(amount) FILTER (is_train) AS max_value,
       bool_or(is_train AND amount IS NULL) AS had_nulls
FROM (
    SELECT *, datetime <= TIMESTAMP '2010-07-01' AS is_train FROM fusion_subdaily_panel
    -- A row outside train lists every column even if the panel is empty.
    UNION ALL BY NAME SELECT false AS is_train
)
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    vmc_10, vmc_30, vmc_50, vmc_70, avg_temp, dew_point_kpa, wind_speed, radiation, precipitation,
    irr_mm, avg_swp
))
GROUP BY column_name
