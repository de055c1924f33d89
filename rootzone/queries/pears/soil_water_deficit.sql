WITH changes AS (
    SELECT *, coalesce(eto, 0) - coalesce(precip_daily, 0) - irrigation_amount AS change
    FROM depth_wide_table
), histories AS (
    SELECT *, list(change) OVER (
               PARTITION BY plot_id, measurement_year ORDER BY measurement_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM changes
), balances AS (
    SELECT *, change + list_reduce(
               list_concat([0::DOUBLE], earlier),
               lambda deficit, step: least(100, greatest(0, deficit + step))
           ) AS balance
    FROM histories
)
SELECT plot_id, measurement_year, measurement_date,
       least(100, greatest(0, balance)) AS deficit_mm, if(balance < 0, -balance, 0) AS surplus_mm
FROM balances
