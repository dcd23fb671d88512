-- uses: overridden_rates
SELECT currency_code, unnest(range(2020, 2027))::INTEGER AS year, 1::DOUBLE AS fx_rate,
       'fallback' AS fx_source
FROM (SELECT DISTINCT currency_code FROM registry) ANTI JOIN overridden_rates USING (currency_code)
