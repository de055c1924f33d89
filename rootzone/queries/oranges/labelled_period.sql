SELECT min(date) AS first_label, max(date) AS last_label
FROM fusion_daily_panel
WHERE avg_swp IS NOT NULL
