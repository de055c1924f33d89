SELECT * FROM renamed_orange_rows
UNION ALL BY NAME
SELECT split, time_idx, 0 AS croptype,
       composite_group_id + (
           SELECT greatest(1000, max(composite_group_id) + 1) FROM renamed_orange_rows
       ) AS composite_group_id,
       avg_moist_30, avg_moist_60, avg_moist_30_missing, avg_moist_60_missing,
       irrigation_treatment, eto, precip_daily, irrigation_amount, swp_mpa
FROM depth_profile_dataset
