-- uses: headed_rows
SELECT * EXCLUDE (country) FROM headed_rows WHERE country = (SELECT min(country) FROM headed_rows)
