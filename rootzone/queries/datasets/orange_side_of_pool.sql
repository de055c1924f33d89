SELECT split, composite_group_id, time_idx,
       avg_moist_30, avg_moist_60, avg_moist_30_missing, avg_moist_60_missing,
       irrigation_treatment, eto, precip_daily, irrigation_amount, swp_mpa
FROM renamed_orange_rows
