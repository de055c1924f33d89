-- Readings with a value at every depth, none of them the bad-reading mark.
SELECT * FROM vol_water_content WHERE -1 NOT IN (vmc_10, vmc_30, vmc_50, vmc_70)
