SELECT country_key, time_key,
       CASE WHEN isfinite(fx_rate) THEN fx_rate END AS fx_rate,
       CASE WHEN isfinite(gdp_growth_pct) THEN gdp_growth_pct END AS gdp_growth_pct,
       CASE WHEN isfinite(inflation_rate_pct) THEN inflation_rate_pct END AS inflation_rate_pct
FROM fact_macro_indicators
