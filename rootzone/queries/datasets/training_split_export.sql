SELECT part, 'processed/' || name || '/' || part || '.parquet' AS path, count(split) AS n_entries,
       count(DISTINCT composite_group_id) AS n_series, count(swp_mpa) AS n_labels
FROM (SELECT 'depth_profile_dataset' AS name, unnest(['train', 'val', 'test']) AS part)
LEFT JOIN depth_profile_dataset ON split = part
GROUP BY ALL
UNION ALL
SELECT 'scaler', 'interim/depth_profile_dataset/scaling_params.json', 8, NULL, NULL
UNION ALL
SELECT 'codes', 'interim/depth_profile_dataset/dummy_map.json', count(*), NULL, NULL
FROM category_dictionary_export
