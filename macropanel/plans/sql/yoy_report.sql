-- uses: report_rows
SELECT * EXCLUDE (country_key, region) FROM report_rows
