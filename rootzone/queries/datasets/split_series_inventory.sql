SELECT split, composite_group_id, tree_id, year, count(*) AS n_rows, count(avg_swp) AS n_labels,
       min(time_idx) AS first_idx, max(time_idx) AS last_idx,
       count(*) FILTER (datetime > previous + INTERVAL 4 HOUR) AS n_holes,
       count(*) FILTER (datetime = previous) AS n_repeats
FROM (
    SELECT *,
           lag(datetime) OVER (PARTITION BY split, composite_group_id ORDER BY time_idx) AS previous
    FROM fusion_subdaily_dataset
)
GROUP BY ALL
