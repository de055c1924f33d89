WITH joined AS (
    SELECT d.*, coalesce(i.irr_mm, 0) AS irr_mm, if(l.avg_swp < -2, NULL, l.avg_swp) AS avg_swp
    FROM tree_daily_table d
    LEFT JOIN irrigation_csv_ingest i USING (date, plot_id, field_id, treatment)
    LEFT JOIN distinct_labels l USING (date, tree_id, treatment)
)
SELECT tree_id || '_' || year(date) AS series_id,
       row_number() OVER (
           PARTITION BY series_id ORDER BY date, avg_swp NULLS FIRST, irr_mm
       ) - 1 AS time_idx,
       *, month(date)::INT AS month, year(date)::INT AS year
FROM joined
WHERE date >= (SELECT min(date) - 5 FROM joined WHERE avg_swp IS NOT NULL)
  AND date <= (SELECT max(date) FROM joined WHERE avg_swp IS NOT NULL)
