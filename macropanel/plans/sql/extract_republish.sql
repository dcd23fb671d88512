-- uses: fact_upsert
WITH joined AS (
  SELECT country_key, country_name AS country, year,
         CASE WHEN isfinite(fx_rate) THEN fx_rate END AS rate,
         CASE WHEN isfinite(gdp_growth_pct) THEN gdp_growth_pct END AS gdp_growth_pct,
         CASE WHEN isfinite(inflation_rate_pct) THEN inflation_rate_pct END AS inflation_rate_pct,
         lag(rate) OVER (PARTITION BY country_name ORDER BY year, country_key) AS previous
  FROM fact_upsert JOIN dim_countries USING (country_key) JOIN dim_time USING (time_key)
)
SELECT row_number() OVER (ORDER BY country, year DESC, country_key DESC) AS position,
       country, year, rate AS fx_rate, rate - previous AS fx_net_change,
       (rate - previous) / nullif(previous, 0) * 100 AS fx_yoy_volatility_pct,
       gdp_growth_pct, inflation_rate_pct
FROM joined
