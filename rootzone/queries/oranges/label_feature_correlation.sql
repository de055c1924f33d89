WITH lagged AS (
    SELECT DISTINCT tree_id, date, avg_swp, unnest(range(6))::INT AS lag_days
    FROM fusion_daily_panel
    WHERE avg_swp IS NOT NULL
), measured AS (
    UNPIVOT tree_daily_table ON vmc_10, vmc_30, vmc_50, vmc_70, temp, precip_mm, eto_mm
    INTO NAME feature VALUE amount
), pairs AS (
    SELECT feature, lag_days, avg_swp, amount
    FROM lagged l
    JOIN measured m ON m.tree_id = l.tree_id AND m.date = l.date - l.lag_days
), cells AS (
    SELECT feature, unnest(range(6))::INT AS lag_days
    FROM unnest(['vmc_10', 'vmc_30', 'vmc_50', 'vmc_70', 'temp', 'precip_mm', 'eto_mm']) f (feature)
)
SELECT feature, lag_days, count(amount) AS n_pairs,
       if(count(DISTINCT amount) > 1 AND count(DISTINCT avg_swp) > 1, corr(avg_swp, amount), NULL)
           AS correlation
FROM cells
LEFT JOIN pairs USING (feature, lag_days)
GROUP BY ALL
