WITH labelled AS (
    SELECT orchard_id, avg_moist_30 AS moist, eto, swp_mpa
    FROM depth_wide_table
    WHERE measurement_date <= DATE '2009-01-01' AND avg_moist_30_missing = 0
      AND swp_mpa IS NOT NULL AND eto IS NOT NULL
), fits AS (
    -- Each simple slope, less what the other feature explains of it.
    SELECT orchard_id,
           (regr_slope(swp_mpa, moist) - regr_slope(swp_mpa, eto) * regr_slope(eto, moist))
               / (1 - regr_r2(eto, moist)) AS moist_coef,
           (regr_slope(swp_mpa, eto) - regr_slope(swp_mpa, moist) * regr_slope(moist, eto))
               / (1 - regr_r2(eto, moist)) AS eto_coef,
           avg(swp_mpa) - moist_coef * avg(moist) - eto_coef * avg(eto) AS intercept
    FROM labelled
    GROUP BY orchard_id
    HAVING count(*) >= 10 AND count(DISTINCT moist) > 1 AND count(DISTINCT eto) > 1
       AND regr_r2(eto, moist) <= 0.9999
)
SELECT orchard_id, count(*) AS n_labels, intercept, moist_coef, eto_coef,
       sqrt(avg(pow(swp_mpa - intercept - moist_coef * moist - eto_coef * eto, 2))) AS rmse
FROM labelled
LEFT JOIN fits USING (orchard_id)
GROUP BY ALL
