SELECT * EXCLUDE (bin_hours)
FROM tree_bins_by_width
WHERE bin_hours = 4
