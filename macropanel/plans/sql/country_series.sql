-- uses: fx_annual_series, indicator_annual_series
SELECT ordinal, country_name, 'fx_rate' AS measure, year, fx_rate AS value
FROM registry JOIN fx_annual_series USING (currency_code)
UNION ALL
SELECT ordinal, country_name, indicator, year, value
FROM registry JOIN indicator_annual_series USING (wb_code)
WHERE indicator IN ('gdp', 'inflation')
