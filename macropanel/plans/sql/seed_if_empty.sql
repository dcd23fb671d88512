-- uses: country_dimension
SELECT * FROM dim_countries
UNION ALL
SELECT * FROM country_dimension WHERE NOT EXISTS (SELECT * FROM dim_countries)
