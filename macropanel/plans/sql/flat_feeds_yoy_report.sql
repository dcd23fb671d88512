-- uses: fx_annual_mean, current_figures
WITH known AS (
  SELECT currency_code, year, CASE WHEN isfinite(fx_rate) THEN fx_rate END AS fx_rate
  FROM fx_overrides
  UNION ALL
  SELECT currency_code, year, fx_rate
    FROM fx_annual_mean ANTI JOIN fx_overrides USING (currency_code)
), rates AS (
  SELECT ordinal, year, fx_rate FROM registry JOIN known USING (currency_code)
  UNION ALL
  SELECT ordinal, unnest(range(2020, 2027))::INTEGER, 1
  FROM registry ANTI JOIN known USING (currency_code)
), figures AS (
  SELECT ordinal, year, gdp, inflation FROM registry JOIN current_figures USING (wb_code)
  WHERE coalesce(gdp, inflation) IS NOT NULL
), aligned AS (
  SELECT *, lag(fx_rate) OVER (PARTITION BY ordinal ORDER BY year) AS previous
  FROM rates FULL JOIN figures USING (ordinal, year) WHERE year BETWEEN 2020 AND 2026
)
SELECT ordinal, country_name AS country, year, fx_rate, fx_rate - previous AS fx_net_change,
       (fx_rate - previous) / nullif(previous, 0) * 100 AS fx_yoy_volatility_pct,
       gdp AS gdp_growth_pct, inflation AS inflation_rate_pct
FROM aligned JOIN registry USING (ordinal)
