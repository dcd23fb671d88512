-- uses: mapped_staged
WITH offers AS (
  SELECT country_key, time_key,
         last(fx_rate ORDER BY staged_at, row_id)
           FILTER (isfinite(fx_rate) AND fx_source IS DISTINCT FROM 'fallback') AS real_rate,
         last(fx_rate ORDER BY staged_at, row_id)
           FILTER (isfinite(fx_rate) AND fx_source = 'fallback') AS fallback_rate,
         last(gdp ORDER BY staged_at, row_id) FILTER (isfinite(gdp)) AS gdp,
         last(inflation ORDER BY staged_at, row_id) FILTER (isfinite(inflation)) AS inflation
  FROM mapped_staged GROUP BY ALL
)
SELECT country_key, time_key,
       coalesce(real_rate, fx_rate, fallback_rate) AS fx_rate,
       coalesce(gdp, gdp_growth_pct) AS gdp_growth_pct,
       coalesce(inflation, inflation_rate_pct) AS inflation_rate_pct
FROM fact_macro_indicators FULL JOIN offers USING (country_key, time_key)
