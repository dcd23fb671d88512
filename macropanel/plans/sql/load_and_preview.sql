-- uses: loaded_facts
SELECT row_number() OVER (ORDER BY country, year DESC)::INTEGER AS position, country, year, fx_rate,
       fx_rate - previous AS fx_net_change,
       (fx_rate - previous) / nullif(previous, 0) * 100 AS fx_yoy_volatility_pct,
       gdp_growth_pct, inflation_rate_pct
FROM (SELECT *, lag(fx_rate) OVER (PARTITION BY country ORDER BY year) AS previous
  FROM loaded_facts)
QUALIFY position <= 10
