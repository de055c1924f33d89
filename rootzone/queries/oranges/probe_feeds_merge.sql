SELECT tree_id, read_at, field_id, treatment, vmc_10, vmc_30, vmc_50, vmc_70,
       feed, file_name, row_no
FROM probe_readings_aligned
LEFT JOIN csv_files USING (file_name)
QUALIFY row_number() OVER (
    PARTITION BY tree_id, read_at ORDER BY feed, delivered_at DESC, file_name DESC, row_no DESC
) = 1
