-- uses: keyed_staged
SELECT * FROM keyed_staged WHERE country_key IS NOT NULL AND time_key IS NOT NULL
