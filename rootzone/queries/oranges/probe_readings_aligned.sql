SELECT feed, file_name, row_no, tree_id, string_split(tree_id, '_')[-1] AS field_id, treatment,
       read_at, read_at::DATE AS date,
       date_trunc('hour', read_at) + CASE
           WHEN read_at <= date_trunc('hour', read_at) + INTERVAL 15 MINUTE THEN INTERVAL 0 MINUTE
           WHEN read_at < date_trunc('hour', read_at) + INTERVAL 45 MINUTE THEN INTERVAL 30 MINUTE
           ELSE INTERVAL 60 MINUTE END AS slot,
       vmc_10, vmc_30, vmc_50, vmc_70
FROM (
    SELECT *, 'db' AS feed, '' AS file_name, id AS row_no,
           if(tree_id = '3_2_0', '1', '3') AS treatment
    FROM sql_file_query
    JOIN readable_times ON time_text = datetime
    WHERE tree_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'csv' AS feed, line_no AS row_no FROM probe_csv_ingest
)
