SELECT split, composite_group_id, time_idx, orchard_id, plot_id, measurement_date, measurement_year,
       month, COLUMNS('^avg_'), orchard_name, soil_text_0to30cm, eto, precip_daily,
       irrigation_code AS irrigation_treatment, pruning_code AS pruning_treatment,
       irrigation_amount,
       if(split = if(day(measurement_date) > 14, 'val', 'test'), NULL, swp_mpa) AS swp_mpa
FROM (
    SELECT *, unnest(if(measurement_date <= DATE '2009-01-01', ['train'], ['val', 'test'])) AS split
    FROM coded_wide_rows
)
