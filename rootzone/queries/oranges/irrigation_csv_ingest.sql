SELECT file_name, line_no, read_at::DATE AS date, plot_id, field_id, treatment,
       if(regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(TRY_CAST(amount AS DOUBLE)), TRY_CAST(amount AS DOUBLE), NULL) AS irr_mm
FROM (
    SELECT file_name, line_no,
           cells[list_position(header, 'date')] AS time_text,
           nullif(cells[list_position(header, 'plot_id')], '') AS plot_id,
           nullif(cells[list_position(header, 'field_id')], '') AS field_id,
           nullif(cells[list_position(header, 'treatment')], '') AS treatment,
           cells[list_position(header, 'irr_mm')] AS amount
    FROM delivered_records
    WHERE file_name LIKE 'irrigation/%'
)
JOIN readable_times USING (time_text)
