SELECT stage, verdict, count(n_rows) AS n_series, coalesce(sum(n_rows), 0)::BIGINT AS n_rows
FROM (
    VALUES ('long', 'saturated'), ('long', 'empty'), ('long', 'short'), ('long', 'gapped'),
           ('long', 'kept'), ('wide', 'blackout'), ('wide', 'kept')
) outcomes (stage, verdict)
LEFT JOIN (
    SELECT 'long' AS stage, verdict, n_rows FROM depth_series_verdicts
    UNION ALL
    SELECT 'wide', if(blacked_out, 'blackout', 'kept'), count(*)
    FROM filled_days
    GROUP BY plot_id, measurement_year, blacked_out
) USING (stage, verdict)
GROUP BY stage, verdict
