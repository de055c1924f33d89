-- The sub-daily panel at each bin width, and for single readings as bin_hours 0.
WITH joined AS (
    SELECT b.*, coalesce(i.irr_mm, 0) AS irr_mm, if(l.avg_swp < -2, NULL, l.avg_swp) AS avg_swp
    FROM (
        SELECT * FROM tree_bins_by_width
        UNION ALL BY NAME
        SELECT *, 0 AS bin_hours, slot AS datetime FROM readings_with_weather
    ) b
    LEFT JOIN irrigation_csv_ingest i USING (date, plot_id, field_id, treatment)
    LEFT JOIN distinct_labels l
           ON l.tree_id = b.tree_id AND l.treatment = b.treatment
          AND l.date = b.datetime::DATE AND b.datetime::TIME <= TIME '12:00'
          AND (b.datetime::TIME = TIME '12:00' OR hour(b.datetime) + b.bin_hours > 12)
    WHERE avg_temp IS NOT NULL AND avg_humidity IS NOT NULL
), trimmed AS (
    SELECT *
    FROM joined
    WINDOW panel AS (PARTITION BY bin_hours)
    QUALIFY datetime >= min(datetime) FILTER (avg_swp IS NOT NULL) OVER panel - INTERVAL 120 HOUR
        AND datetime <= max(datetime) FILTER (avg_swp IS NOT NULL) OVER panel
)
SELECT bin_hours, tree_id || '_' || year(datetime) AS series_id,
       row_number() OVER (
           PARTITION BY bin_hours, series_id
           ORDER BY coalesce(read_at, datetime), feed, file_name, row_no, weather_id,
                    avg_swp NULLS FIRST, irr_mm
       ) - 1 AS time_idx,
       * EXCLUDE (bin_hours, feed, file_name, row_no, read_at, slot, weather_id),
       hour(datetime)::INT AS hour, month(datetime)::INT AS month, year(datetime)::INT AS year
FROM trimmed
