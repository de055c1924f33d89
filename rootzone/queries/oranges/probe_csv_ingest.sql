WITH picked AS (
    SELECT file_name, line_no,
           cells[list_position(header, 'tree_id')] AS tree_id,
           cells[list_position(header, 'datetime')] AS time_text,
           [cells[list_position(header, name)]
            FOR name IN ['treatment', 'vmc_10', 'vmc_30', 'vmc_50', 'vmc_70']] AS texts
    FROM delivered_records
    WHERE file_name LIKE 'probes/%'
), parsed AS (
    SELECT *, [if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(TRY_CAST(t AS DOUBLE)), TRY_CAST(t AS DOUBLE), NULL)
               FOR t IN texts] AS numbers
    FROM picked
)
SELECT file_name, line_no, tree_id, read_at, trunc(numbers[1])::HUGEINT::VARCHAR AS treatment,
       numbers[2] AS vmc_10, numbers[3] AS vmc_30, numbers[4] AS vmc_50, numbers[5] AS vmc_70
FROM parsed
JOIN readable_times USING (time_text)
WHERE tree_id <> ''
