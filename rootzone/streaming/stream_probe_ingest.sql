SELECT row_no AS id, tree_id, field_id, treatment, date, slot, vmc_10, vmc_30, vmc_50, vmc_70
FROM probe_readings_aligned
WHERE feed = 'db'
