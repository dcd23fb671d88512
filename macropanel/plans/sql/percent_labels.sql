-- uses: labelled_rows
SELECT country_key, country, year, gdp_label, inflation_label FROM labelled_rows
