SELECT plot_id, kind, logged_at::DATE AS measurement_date, nullif(amount, 'NaN') AS amount
FROM plot_log
