-- uses: report_rows
SELECT country_key, country, year, fx_rate, fx_yoy_volatility_pct FROM report_rows
