WITH named AS (
    SELECT tree_id, read_at, cells,
           [if(header[place] = '', 'Unnamed: ' || (place - 1), header[place])
            FOR place IN range(1, len(header) + 1)] AS names
    FROM delivered_records
    JOIN probe_csv_ingest USING (file_name, line_no)
), valued AS (
    SELECT tree_id, read_at, column_name, cells[list_position(names, column_name)] AS text,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM named)
    WHERE text NOT IN ('', 'NA', 'NaN') AND column_name NOT IN (
        'tree_id', 'datetime', 'treatment', 'vmc_10', 'vmc_30', 'vmc_50', 'vmc_70'
    )
)
SELECT tree_id, read_at::DATE AS date, column_name, plot_id, count(*) AS n_values,
       avg(number) FILTER (is_numeric) AS mean_value,
       first(text ORDER BY read_at DESC, text DESC) FILTER (NOT is_numeric) AS last_text
FROM (
    SELECT *, bool_and(number IS NOT NULL) OVER (PARTITION BY column_name) AS is_numeric FROM valued
)
LEFT JOIN trees USING (tree_id)
GROUP BY ALL
