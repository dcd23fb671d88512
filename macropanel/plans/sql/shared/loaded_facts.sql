-- uses: panel_align, country_dimension
SELECT country_key, (200 + year - 2020)::BIGINT AS time_key, country_name AS country, year, fx_rate,
       gdp AS gdp_growth_pct, inflation AS inflation_rate_pct
FROM panel_align
JOIN (SELECT country_name, min(country_key) AS country_key FROM country_dimension GROUP BY ALL)
  USING (country_name)
WHERE year BETWEEN 2020 AND 2026
QUALIFY ordinal = max(ordinal) OVER (PARTITION BY country_key, year)
