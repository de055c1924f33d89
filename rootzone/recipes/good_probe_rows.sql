-- The database readings with a value at every depth, none of them the bad-reading mark.
SELECT id, tree_id, datetime, vmc_10, vmc_30, vmc_50, vmc_70
FROM vol_water_content
WHERE vmc_10 <> -1 AND NOT isnan(vmc_10)
  AND vmc_30 <> -1 AND NOT isnan(vmc_30)
  AND vmc_50 <> -1 AND NOT isnan(vmc_50)
  AND vmc_70 <> -1 AND NOT isnan(vmc_70)
