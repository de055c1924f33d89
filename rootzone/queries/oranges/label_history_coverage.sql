SELECT l.series_id, l.datetime, count(DISTINCT l.avg_swp) AS n_labels,
       count(DISTINCT h.datetime) AS n_history_bins,
       count(DISTINCT h.datetime)
           FILTER (h.vmc_10 + h.vmc_30 + h.vmc_50 + h.vmc_70 IS NOT NULL) AS n_full_bins,
       n_history_bins = 30 AS complete
FROM fusion_subdaily_panel l
LEFT JOIN fusion_subdaily_panel h
       ON h.series_id = l.series_id
      AND h.datetime >= l.datetime - INTERVAL 120 HOUR AND h.datetime < l.datetime
WHERE l.avg_swp IS NOT NULL
GROUP BY l.series_id, l.datetime
