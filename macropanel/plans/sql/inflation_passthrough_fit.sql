-- uses: yearly_changes
WITH observations AS (
  SELECT region, change AS x, earlier_inflation AS z, inflation_rate_pct AS y FROM yearly_changes
  WHERE change > -50 AND change < 100 AND fx_rate <> 1 AND earlier_rate <> 1 AND y + z IS NOT NULL
), partialled AS (
  SELECT *, x - z * regr_slope(x, z) OVER area AS x_alone,
         z - x * regr_slope(z, x) OVER area AS z_alone,
         abs(corr(x, z) OVER area) < 1 - 1e-12 AS is_unique
  FROM observations WINDOW area AS (PARTITION BY region)
), solved AS (
  SELECT *, CASE WHEN is_unique THEN regr_slope(y, x_alone) OVER area END AS passthrough,
         CASE WHEN is_unique THEN regr_slope(y, z_alone) OVER area END AS persistence,
         y - passthrough * x - persistence * z AS remainder
  FROM partialled WINDOW area AS (PARTITION BY region)
)
SELECT region, count(*) AS n_obs, avg(remainder) AS intercept, passthrough, persistence,
       stddev_pop(remainder) AS rmse
FROM solved GROUP BY ALL HAVING n_obs >= 20
