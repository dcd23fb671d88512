-- uses: country_dimension
SELECT 'dim_countries' AS dimension, country_key AS dim_key, country_name, currency_code, region,
       NULL::INTEGER AS year
FROM country_dimension
UNION ALL
SELECT 'dim_time', 200 + year - 2020, NULL, NULL, NULL, year::INTEGER
FROM range(2020, 2027) years(year)
