WITH stored_rows (recipe, split, series, target) AS (
    SELECT 'depth_profile_dataset', split, composite_group_id, swp_mpa FROM depth_profile_dataset
    UNION ALL
    SELECT 'depth_profile_vwc_dataset', split, composite_group_id, swp_mpa
    FROM depth_profile_vwc_dataset
    UNION ALL
    SELECT 'fusion_daily_dataset', split, composite_group_id, avg_swp FROM fusion_daily_dataset
    UNION ALL
    SELECT 'fusion_subdaily_dataset', split, composite_group_id, avg_swp
    FROM fusion_subdaily_dataset
    UNION ALL
    SELECT 'pooled_dataset', split, composite_group_id, swp_mpa FROM pooled_dataset
    UNION ALL
    SELECT 'pooled_vwc_dataset', split, composite_group_id, swp_mpa FROM pooled_vwc_dataset
)
SELECT recipe, split, count(series) AS n_rows, count(DISTINCT series) AS n_series,
       count(target) AS n_labels
FROM (
    SELECT recipe, unnest(['train', 'val', 'test']) AS split
    FROM unnest([
        'depth_profile_dataset', 'depth_profile_vwc_dataset', 'fusion_daily_dataset',
        'fusion_subdaily_dataset', 'pooled_dataset', 'pooled_vwc_dataset'
    ]) recipes (recipe)
)
LEFT JOIN stored_rows USING (recipe, split)
GROUP BY ALL
