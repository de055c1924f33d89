-- The added row without a split lists every column even if the dataset is empty.
SELECT column_name,
       min(amount) FILTER (split = 'train') AS min_value,
       max(amount) FILTER (split = 'train') AS max_value,
       bool_or(split = 'train' AND amount IS NULL) AS had_nulls
FROM (FROM split_daily_rows UNION ALL BY NAME SELECT '' AS split)
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    vmc_10, vmc_30, vmc_50, vmc_70, temp, precip_mm, eto_mm, irr_mm, avg_swp
))
GROUP BY column_name
