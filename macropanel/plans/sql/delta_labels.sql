-- uses: labelled_rows
SELECT country_key, country, year, delta_label FROM labelled_rows
