-- uses: star
SELECT * EXCLUDE (currency_code, region) FROM star
