SELECT plot_id, unnest(treatments, recursive := true)
FROM plot
