-- uses: yearly_rates, current_figures
WITH weighted AS (
  SELECT *, gdp_local / CASE WHEN currency_code = 'USD' THEN 1 ELSE mean_rate END AS weight
  FROM registry JOIN current_figures USING (wb_code)
  LEFT JOIN yearly_rates USING (currency_code, year)
)
SELECT region, year, count(*) AS n_countries, sum(weight) AS gdp_usd,
       sum(weight * gdp) / sum(weight) AS gdp_growth_pct,
       sum(weight * inflation) / sum(weight) AS inflation_rate_pct
FROM weighted WHERE weight > 0 AND gdp + inflation IS NOT NULL GROUP BY ALL
