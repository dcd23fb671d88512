-- uses: report_rows
SELECT year,
       row_number() OVER (PARTITION BY year
         ORDER BY fx_yoy_volatility_pct DESC, country_key)::INTEGER
         AS position,
       country_key, country, fx_rate, fx_yoy_volatility_pct, inflation_rate_pct
FROM report_rows WHERE fx_yoy_volatility_pct > 0
QUALIFY position <= 10
