-- The upper two depths of the sound readings, from a database view that adds each tree's plot.
SELECT id, tree_id, plot_id, datetime, vmc_10, vmc_30
FROM probe_plots
WHERE vmc_10 <> -1 AND vmc_30 <> -1 AND vmc_50 <> -1 AND vmc_70 <> -1
