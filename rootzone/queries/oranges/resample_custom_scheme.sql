WITH binned AS (
    SELECT *, time_bucket(
               INTERVAL 5 HOUR, slot, (min(slot) OVER (PARTITION BY tree_id))::DATE::TIMESTAMP
           ) AS bin_start
    FROM probe_readings_aligned
)
SELECT tree_id, bin_start, depth_cm, count(v) AS n_values, coalesce(sum(v), 0) AS sum_value,
       avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value, median(v) AS median_value,
       stddev_samp(v) AS std_value, any_value(v ORDER BY read_at, v) AS earliest_value,
       any_value(v ORDER BY read_at DESC, v DESC) AS latest_value
FROM (
    SELECT *, unnest([10, 30, 50, 70]) AS depth_cm, unnest([vmc_10, vmc_30, vmc_50, vmc_70]) AS v
    FROM binned
)
GROUP BY ALL
