-- uses: labelled_rows
SELECT * EXCLUDE (year) FROM labelled_rows WHERE year = 2024
