-- uses: loaded_facts
SELECT * EXCLUDE (country, year) FROM loaded_facts
