-- uses: keyed_staged
SELECT row_id, staged_at, wb_code, country_name, year,
       CASE WHEN year IS NULL THEN 'null_year'
            WHEN country_key IS NULL THEN 'unknown_country'
            ELSE 'unknown_year' END AS reason
FROM keyed_staged WHERE country_key IS NULL OR time_key IS NULL
