SELECT 99 + row_number() OVER (ORDER BY ordinal) AS country_key, country_name, currency_code, region
FROM registry
