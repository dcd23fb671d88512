-- uses: fact_upsert
WITH merged AS (
  SELECT country_key, country_name AS country, year,
         CASE WHEN isfinite(fx_rate) THEN fx_rate END AS rate,
         lag(rate) OVER (PARTITION BY country_name ORDER BY year, country_key) AS previous,
         gdp_growth_pct AS gdp, inflation_rate_pct AS inflation
  FROM fact_upsert JOIN dim_countries USING (country_key) JOIN dim_time USING (time_key)
)
SELECT country_key, country, year, rate AS fx_rate, rate - previous AS fx_net_change,
       (rate - previous) / nullif(previous, 0) * 100 AS fx_yoy_volatility_pct,
       CASE WHEN isfinite(gdp) THEN gdp END AS gdp_growth_pct,
       CASE WHEN isfinite(inflation) THEN inflation END AS inflation_rate_pct
FROM merged
