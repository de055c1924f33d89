SELECT field_id, series_id AS composite_group_id,
       row_number() OVER (PARTITION BY field_id ORDER BY md5('42:' || series_id)) - 1 AS turn
FROM fusion_daily_panel
GROUP BY field_id, series_id
