-- uses: report_rows
SELECT year, country, fx_yoy_volatility_pct FROM report_rows
QUALIFY country_key = max(country_key) OVER (PARTITION BY country, year)
