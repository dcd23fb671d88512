-- uses: dim_country_sync, panel_align
WITH synced_keys AS (
  SELECT country_name, min(country_key) AS country_key FROM dim_country_sync GROUP BY ALL
), incoming AS (
  SELECT country_key, time_key, fx_rate, gdp, inflation
  FROM panel_align JOIN synced_keys USING (country_name) JOIN dim_time USING (year)
  QUALIFY ordinal = max(ordinal) OVER (PARTITION BY country_key, time_key)
), refreshed AS (
  SELECT *, 'kept' AS fact_action
  FROM fact_macro_indicators ANTI JOIN incoming USING (country_key, time_key)
  UNION ALL
  SELECT *, 'replaced' FROM incoming SEMI JOIN fact_macro_indicators USING (country_key, time_key)
  UNION ALL
  SELECT *, 'inserted' FROM incoming ANTI JOIN fact_macro_indicators USING (country_key, time_key)
), joined AS (
  SELECT *, CASE WHEN isfinite(fx_rate) THEN fx_rate END AS rate,
         lag(rate) OVER (PARTITION BY country_name ORDER BY year, country_key) AS previous
  FROM refreshed JOIN dim_country_sync USING (country_key) JOIN dim_time USING (time_key)
)
SELECT country_key, country_name AS country, year, rate AS fx_rate,
       rate - previous AS fx_net_change,
       (rate - previous) / nullif(previous, 0) * 100 AS fx_yoy_volatility_pct,
       CASE WHEN isfinite(gdp_growth_pct) THEN gdp_growth_pct END AS gdp_growth_pct,
       CASE WHEN isfinite(inflation_rate_pct) THEN inflation_rate_pct END AS inflation_rate_pct,
       currency_code, region, fact_action
FROM joined
