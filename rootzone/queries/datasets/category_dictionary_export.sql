SELECT 'composite_group_id' AS column_name,
       orchard_id || '_' || plot_id || '_' || measurement_year AS category,
       composite_group_id AS code
FROM coded_wide_rows
UNION SELECT 'irrigation_treatment', irrigation_treatment, irrigation_code FROM coded_wide_rows
UNION SELECT 'pruning_treatment', pruning_treatment, pruning_code FROM coded_wide_rows
