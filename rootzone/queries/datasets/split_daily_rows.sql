WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY tree_id, date) AS place FROM fusion_daily_panel
), firsts AS (
    SELECT *, min(place) OVER (PARTITION BY series_id) AS series_at,
           min(place) OVER (PARTITION BY treatment) AS treatment_at
    FROM placed
)
SELECT split, dense_rank() OVER (ORDER BY series_at) - 1 AS composite_group_id, time_idx,
       tree_id, date, month, year, field_id, plot_id,
       dense_rank() OVER (ORDER BY treatment_at) - 1 AS treatment,
       vmc_10, vmc_30, vmc_50, vmc_70, temp, precip_mm, eto_mm, irr_mm,
       if(split = if(day(date) > 14, 'val', 'test'), NULL, avg_swp) AS avg_swp
FROM (
    SELECT *, unnest(if(date <= DATE '2010-07-01', ['train'], ['val', 'test'])) AS split
    FROM firsts
)
