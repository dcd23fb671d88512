-- uses: fx_annual_series, indicator_annual_series
WITH rates AS (
  SELECT ordinal, year, fx_rate, fx_source FROM registry JOIN fx_annual_series USING (currency_code)
), figures AS (
  SELECT * FROM registry JOIN indicator_annual_series USING (wb_code)
)
SELECT ordinal, wb_code, country_name, year, fx_rate, gdp, inflation, fx_source
FROM rates
FULL JOIN (SELECT ordinal, year, value AS gdp FROM figures WHERE indicator = 'gdp')
  USING (ordinal, year)
FULL JOIN (SELECT ordinal, year, value AS inflation FROM figures WHERE indicator = 'inflation')
  USING (ordinal, year)
JOIN registry USING (ordinal)
