SELECT tree_id, plot_id, row_no AS id, read_at, vmc_10, vmc_30, vmc_50, vmc_70,
       count(*) OVER (PARTITION BY tree_id) AS n_readings
FROM probe_readings_aligned
LEFT JOIN trees USING (tree_id)
WHERE feed = 'db'
QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY read_at DESC, row_no DESC) = 1
