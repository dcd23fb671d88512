-- uses: star
WITH newest AS (
  SELECT country_key, year, fx_rate, gdp_growth_pct, inflation_rate_pct FROM star
  WHERE fx_rate + gdp_growth_pct + inflation_rate_pct IS NOT NULL
  QUALIFY year = max(year) OVER (PARTITION BY country_key)
)
SELECT country_key, country_name AS country, year, fx_rate, gdp_growth_pct, inflation_rate_pct,
       max(year) OVER () - year AS years_behind
FROM dim_countries LEFT JOIN newest USING (country_key)
