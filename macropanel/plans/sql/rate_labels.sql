-- uses: labelled_rows
SELECT country_key, country, year, rate_label FROM labelled_rows
