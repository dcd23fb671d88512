-- uses: labelled_rows
SELECT country_key, country, year, movement_flag FROM labelled_rows
