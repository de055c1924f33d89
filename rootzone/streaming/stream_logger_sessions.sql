WITH steps AS (
    SELECT tree_id, read_at,
           read_at > lag(read_at) OVER (PARTITION BY tree_id ORDER BY read_at) + INTERVAL 4 HOUR
               AS after_pause
    FROM probe_readings_aligned
    WHERE feed = 'db'
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY tree_id ORDER BY read_at) AS pauses
    FROM steps
)
SELECT tree_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_readings
FROM numbered
GROUP BY tree_id, pauses
