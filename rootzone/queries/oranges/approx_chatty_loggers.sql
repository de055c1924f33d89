SELECT tree_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM vol_water_content
WHERE tree_id IS NOT NULL
GROUP BY tree_id
QUALIFY approx_rows * 100 >= total_rows
