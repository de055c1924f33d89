SELECT l.*, v.verdict
FROM depth_long_table l
JOIN depth_series_verdicts v
  ON v.plot_id = l.plot_id
 AND v.depth_cm IS NOT DISTINCT FROM l.depth_cm
 AND v.measurement_year IS NOT DISTINCT FROM l.measurement_year
