-- uses: staged_without_nan, name_keys
SELECT DISTINCT *
FROM staged_without_nan LEFT JOIN name_keys USING (country_name) LEFT JOIN dim_time USING (year)
