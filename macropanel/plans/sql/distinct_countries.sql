-- uses: star
SELECT country, row_number() OVER (ORDER BY country) AS position FROM star GROUP BY country
