SELECT orchard_id, vg.alpha, vg.n, vg.theta_s, vg.theta_r
FROM orchard
WHERE vg.alpha > 0 AND vg.n > 1
  AND NOT (isnan(vg.alpha) OR isnan(vg.n) OR isnan(vg.theta_s) OR isnan(vg.theta_r))
