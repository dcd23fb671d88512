-- uses: report_rows
SELECT row_number() OVER (PARTITION BY country ORDER BY year DESC, country_key DESC) AS line_no,
       * EXCLUDE (country_key, region)
FROM report_rows
