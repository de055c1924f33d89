SELECT series_id AS composite_group_id, count(*) AS n_rows, count(avg_swp) AS n_labels
FROM fusion_daily_panel
GROUP BY series_id
