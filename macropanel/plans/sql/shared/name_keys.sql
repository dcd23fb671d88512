SELECT country_name, min(country_key) AS country_key FROM dim_countries GROUP BY ALL
