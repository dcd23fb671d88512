-- uses: report_rows
SELECT row_number() OVER (ORDER BY country, year DESC, country_key DESC) AS position,
       * EXCLUDE (country_key, region)
FROM report_rows
