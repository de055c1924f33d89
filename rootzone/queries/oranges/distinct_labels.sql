SELECT read_at::DATE AS date, tree_id, treatment, nullif(avg_swp, 'NaN') AS avg_swp,
       count(*) AS n_rows
FROM tree_swp s
LEFT JOIN readable_times ON time_text = s.date
GROUP BY 1, 2, 3, 4
